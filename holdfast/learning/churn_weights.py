"""Learn churn signal weights from observed cancellations to compare with the hand-tuned weights."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import literal
from holdfast.operators.churn import CHURN_MODEL
from holdfast.operators.rollups import aggregate_by_party, with_rollups
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_table

# Exclude sig_mono_line to avoid label leakage: a cancellation itself makes a customer mono-line.
FEATURES = (
    "tenure_years",
    *(
        signal.column
        for signal in CHURN_MODEL.signals
        if signal.column != "sig_mono_line"
    ),
)
INTERCEPT = "intercept"

WEIGHT_COLUMNS = {
    "feature": "string",
    "weight": "double",
    "examples": "bigint",
    "positives": "bigint",
}


def fit_churn_weights(
    customer_360: DataFrame, policies: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression predicting policy cancellation and return one row per feature.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights, excluding the
    intercept. The weights are null unless both classes are present.
    """
    cancellation_counts = aggregate_by_party(
        policies.filter("status = 'CANCELLED'"), {"cancellations": "count(*)"}
    )
    # Signals take two or three values and tenure is in tenths of a year, so collapsing identical
    # examples into weighted rows bounds the training set size regardless of the customer count.
    weighted_examples = materialize(
        with_rollups(
            customer_360.filter("tenure_years IS NOT NULL"), cancellation_counts
        )
        .groupBy(*FEATURES, expr("IF(cancellations > 0, 1, 0) AS label"))
        .count()
    )
    num_examples, num_positives = weighted_examples.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(label * count), 0)"
    ).first()

    weights = dict.fromkeys((*FEATURES, INTERCEPT))
    if 0 < num_positives < num_examples:
        features = expr(f"CAST(array({', '.join(FEATURES)}) AS array<double>)")
        # Double regParam because MLlib scales its L2 term by 1/2.
        model = LogisticRegression(
            regParam=2 * l2_penalty,
            standardization=False,
            weightCol="count",
            maxIter=300,
            tol=1e-9,
        ).fit(
            weighted_examples.select(
                "label", "count", array_to_vector(features).alias("features")
            )
        )
        weights = dict(
            zip(weights, [*model.coefficients.toArray().tolist(), model.intercept])
        )

    rows = [
        {
            "feature": feature,
            "weight": weight,
            "examples": num_examples,
            "positives": num_positives,
        }
        for feature, weight in weights.items()
    ]
    return create_small_table(customer_360.sparkSession, rows, WEIGHT_COLUMNS)


def predict_cancellation_probability(
    customer_360: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each customer's predicted cancellation probability and hand-weighted risk score."""
    weight_by_feature = {
        row.feature: row.weight for row in weights.take(len(FEATURES) + 1)
    }
    terms = [
        f"{literal(weight_by_feature[feature])} * {feature}" for feature in FEATURES
    ]
    log_odds = " + ".join([literal(weight_by_feature[INTERCEPT]), *terms])
    return customer_360.selectExpr(
        "party_id",
        "churn_risk_score",
        f"1 / (1 + exp(-({log_odds}))) AS cancellation_probability",
    )
