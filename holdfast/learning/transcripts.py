"""Linear models that predict churn language and sentiment from transcripts.

Both use binary bag-of-words features over the full text. They train on older interactions and hold
out the most recent for testing, which mirrors their use on calls that arrive after training.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from holdfast.functions.clock import timestamp_within_days
from holdfast.functions.expressions import first_matching_label, literal
from holdfast.functions.text import WORD
from holdfast.operators.enrichment import (
    get_earliest_replies,
    filter_llm_replies,
    parse_replies,
    transcribed_calls,
)

HOLDOUT_DAYS = 30
_NUM_HASH_BUCKETS = 2**15


def build_churn_language_examples(
    interactions: DataFrame, model_replies: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all transcribed calls, labelled with the LLM's churn signal where available."""
    calls = _deduplicate_interactions(transcribed_calls(interactions))
    llm_labels = get_earliest_replies(
        parse_replies(filter_llm_replies(model_replies)), "ai_churn_signal"
    )
    return _assign_data_split(
        calls.join(llm_labels, "interaction_id", "left"), "ai_churn_signal", as_of
    )


def build_sentiment_examples(interactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return all transcripts, labelled with their sentiment score where it is in [0, 1]."""
    transcripts = _deduplicate_interactions(
        interactions.filter("transcript_text IS NOT NULL")
    )
    return _assign_data_split(
        transcripts, "IF(sentiment_score BETWEEN 0 AND 1, sentiment_score, NULL)", as_of
    )


def build_feature_pipeline() -> PipelineModel:
    """Build the pipeline that converts ``transcript_text`` to ``features``. It needs no fitting."""
    return PipelineModel(
        [
            RegexTokenizer(
                inputCol="transcript_text", outputCol="words", pattern=WORD, gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_HASH_BUCKETS,
                binary=True,
            ),
        ]
    )


def train_churn_language(examples: DataFrame) -> Transformer:
    """Train a churn language classifier on the ``features`` of the ``TRAIN`` examples."""
    return _fit_model(
        examples, LogisticRegression(regParam=0.01, maxIter=15, family="binomial")
    )


def train_sentiment(examples: DataFrame) -> Transformer:
    """Train a sentiment score regressor on the ``features`` of the ``TRAIN`` examples."""
    return _fit_model(
        examples, LinearRegression(regParam=0.01, maxIter=15, solver="l-bfgs")
    )


def add_predictions(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add either model's prediction as ``output_col``, clipped to [0, 1]."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored.selectExpr(
        *df.columns, f"least(greatest(prediction, 0), 1) AS {output_col}"
    )


def _deduplicate_interactions(interactions: DataFrame) -> DataFrame:
    columns = (
        "interaction_id",
        "interaction_date",
        "sentiment_score",
        "transcript_text",
    )
    return interactions.select(*columns).dropDuplicates(["interaction_id"])


def _assign_data_split(df: DataFrame, label_expr: str, as_of: datetime) -> DataFrame:
    split = first_matching_label(
        {
            "UNLABELLED": f"{label_expr} IS NULL",
            "TEST": timestamp_within_days("interaction_date", HOLDOUT_DAYS, as_of),
            "TRAIN": "TRUE",
        }
    )
    return df.selectExpr(
        "interaction_id",
        f"{split} AS data_split",
        f"{label_expr} AS label",
        "transcript_text",
    )


def _fit_model(examples: DataFrame, estimator: Estimator) -> Transformer:
    train_df = examples.filter("data_split = 'TRAIN'").selectExpr(
        "features", "CAST(label AS double) AS label"
    )
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        # With no label variance, predict a constant: the only label, or 0.5 if there is no data.
        constant_prediction = literal(0.5 if min_label is None else min_label)
        return SQLTransformer(
            statement=f"SELECT *, {constant_prediction} AS prediction FROM __THIS__"
        )
    return estimator.fit(train_df)
