"""Queries that train the models and return their results for the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import learn
from holdfast.queries.inputs import create_warehouse, load_book


def call_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster calls into ten themes and return each call's theme and distance to its centroid."""
    return learn.learn_themes(load_book(spark, data_dir), create_warehouse(spark))


def churn_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn signal weights to observed cancellations."""
    return learn.learn_churn_weights(
        load_book(spark, data_dir), create_warehouse(spark)
    )


def churn_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the language model's labels and predict each call's churn language probability."""
    return learn.learn_churn_language(
        load_book(spark, data_dir), create_warehouse(spark)
    )


def call_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transcript's sentiment from its text."""
    return learn.learn_sentiment(load_book(spark, data_dir), create_warehouse(spark))
