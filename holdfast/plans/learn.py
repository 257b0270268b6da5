"""Training and inference jobs. Models are saved so new data can be scored without retraining."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from holdfast.learning import transcripts
from holdfast.learning.churn_weights import (
    predict_cancellation_probability,
    fit_churn_weights,
)
from holdfast.learning.themes import assign_themes, cluster_themes
from holdfast.operators.enrichment import transcribed_calls
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.search.semantic import build_call_vectors
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse


def learn_themes(book: Book, warehouse: Warehouse) -> DataFrame:
    """Cluster calls into themes, publish the centroids, and return each call with its theme."""
    clustered_calls, centroids = cluster_themes(
        build_call_vectors(book.interactions, book.tables["model_replies"])
    )
    warehouse.publish(layout.THEME_CENTRES, centroids)
    return clustered_calls


def learn_churn_weights(book: Book, warehouse: Warehouse) -> DataFrame:
    """Fit churn signal weights to observed cancellations, then publish and return them."""
    weights = fit_churn_weights(book.customer_360, book.tables["policies"])
    return warehouse.publish(layout.CHURN_WEIGHTS, weights)


def learn_churn_language(book: Book, warehouse: Warehouse) -> DataFrame:
    """Train and publish the churn language classifier, and return each call's churn probability."""
    replies = book.tables["model_replies"]
    examples = transcripts.build_churn_language_examples(
        book.interactions, replies, book.as_of
    )
    train_fn = transcripts.train_churn_language
    model_location = layout.CHURN_LANGUAGE_MODEL
    return _train_and_score_transcripts(
        examples, train_fn, warehouse, model_location, "churn_probability"
    )


def learn_sentiment(book: Book, warehouse: Warehouse) -> DataFrame:
    """Train and publish the sentiment model, and return each transcript's predicted score."""
    examples = transcripts.build_sentiment_examples(book.interactions, book.as_of)
    train_fn = transcripts.train_sentiment
    model_location = layout.SENTIMENT_MODEL
    return _train_and_score_transcripts(
        examples, train_fn, warehouse, model_location, "predicted_score"
    )


def predict_themes(book: Book, warehouse: Warehouse) -> DataFrame:
    """Assign each call to the nearest published theme centroid."""
    call_vectors = build_call_vectors(book.interactions, book.tables["model_replies"])
    return assign_themes(call_vectors, warehouse.read(layout.THEME_CENTRES))


def predict_cancellations(book: Book, warehouse: Warehouse) -> DataFrame:
    """Score every customer with the published weights."""
    return predict_cancellation_probability(
        book.customer_360, warehouse.read(layout.CHURN_WEIGHTS)
    )


def predict_churn_language(book: Book, warehouse: Warehouse) -> DataFrame:
    """Score every transcribed call with the published classifier."""
    calls = transcribed_calls(book.interactions)
    return _score_transcripts(
        calls, warehouse, layout.CHURN_LANGUAGE_MODEL, "churn_probability"
    )


def predict_sentiment(book: Book, warehouse: Warehouse) -> DataFrame:
    """Score every transcript with the published sentiment model."""
    transcripts_df = book.interactions.filter("transcript_text IS NOT NULL")
    return _score_transcripts(
        transcripts_df, warehouse, layout.SENTIMENT_MODEL, "predicted_score"
    )


def _train_and_score_transcripts(
    examples: DataFrame,
    train_fn: Callable[[DataFrame], Transformer],
    warehouse: Warehouse,
    model_location: str,
    output_col: str,
) -> DataFrame:
    """Train, publish and apply a model, tokenizing each text once for both training and scoring."""
    feature_pipeline = transcripts.build_feature_pipeline()
    examples = materialize(
        feature_pipeline.transform(examples).drop("transcript_text", "words")
    )
    model = train_fn(examples)
    warehouse.publish_files(
        model_location, PipelineModel([*feature_pipeline.stages, model]).save
    )
    return transcripts.add_predictions(model, examples, output_col).drop("features")


def _score_transcripts(
    df: DataFrame, warehouse: Warehouse, model_location: str, output_col: str
) -> DataFrame:
    (path,) = warehouse.paths(model_location)
    transcripts_df = df.select("interaction_id", "transcript_text")
    predictions = transcripts.add_predictions(
        PipelineModel.load(path), transcripts_df, output_col
    )
    return predictions.drop("transcript_text").distinct()
