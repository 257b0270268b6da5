"""Validate the trained models against exact solutions and held-out data."""

from collections import Counter

import numpy as np
import pytest
from holdfast.plans import learn
from holdfast.queries.inputs import load_book
from holdfast.queries.statements import statement
from tests.books import make_at_risk_couple, make_calls_with_vectors
from tests.support import ago, collect_by_key, read_rows, collect_dicts, run_sql


def expected_split(label, interaction):
    if label is None:
        return "UNLABELLED"
    interaction_date = interaction["interaction_date"]
    return "TEST" if interaction_date and interaction_date >= ago(30) else "TRAIN"


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_churn_weights_are_null_without_cancellations(book_of, warehouse):
    weights = collect_dicts(
        learn.learn_churn_weights(book_of(**make_at_risk_couple()), warehouse)
    )
    assert [(row["weight"], row["examples"]) for row in weights] == [(None, 2)] * 10


def test_churn_language_is_recognised_in_held_out_calls(spark, data, warehouse):
    book = load_book(spark, data)
    predictions = collect_by_key(
        learn.learn_churn_language(book, warehouse), "interaction_id"
    )
    enriched = run_sql(data, statement("call_enrichment"))
    labels = {row["interaction_id"]: row["ai_churn_signal"] for row in enriched}
    calls = run_sql(data, statement("transcribed_calls"))
    assert len(predictions) == len(calls)
    for call in calls:
        row, label = predictions[call["interaction_id"]], labels.get(
            call["interaction_id"]
        )
        assert (row["label"], row["data_split"]) == (label, expected_split(label, call))
        assert 0 <= row["churn_probability"] <= 1

    held_out = [row for row in predictions.values() if row["data_split"] == "TEST"]
    positive_scores = np.array(
        [row["churn_probability"] for row in held_out if row["label"]]
    )
    negative_scores = np.array(
        [row["churn_probability"] for row in held_out if not row["label"]]
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9

    reloaded_df = learn.predict_churn_language(book, warehouse)
    expected = {
        call_id: row["churn_probability"] for call_id, row in predictions.items()
    }
    assert (
        collect_by_key(reloaded_df, "interaction_id", "churn_probability") == expected
    )


def test_sentiment_beats_mean_baseline_on_held_out_transcripts(spark, data, warehouse):
    book = load_book(spark, data)
    predictions = collect_by_key(
        learn.learn_sentiment(book, warehouse), "interaction_id"
    )
    transcribed = [
        row
        for row in read_rows(data, "interactions")
        if row["transcript_text"] is not None
    ]
    assert predictions.keys() == {row["interaction_id"] for row in transcribed}
    for interaction in transcribed:
        row, score = (
            predictions[interaction["interaction_id"]],
            interaction["sentiment_score"],
        )
        label = score if score is not None and 0 <= score <= 1 else None
        assert (row["label"], row["data_split"]) == (
            label,
            expected_split(label, interaction),
        )
        assert 0 <= row["predicted_score"] <= 1

    def get_column(name, split):
        return np.array(
            [row[name] for row in predictions.values() if row["data_split"] == split],
            float,
        )

    test_labels = get_column("label", "TEST")
    mae = np.abs(get_column("predicted_score", "TEST") - test_labels).mean()
    assert (
        mae <= 0.75 * np.abs(get_column("label", "TRAIN").mean() - test_labels).mean()
    )

    reloaded = collect_by_key(
        learn.predict_sentiment(book, warehouse), "interaction_id", "predicted_score"
    )
    assert reloaded == {
        interaction_id: row["predicted_score"]
        for interaction_id, row in predictions.items()
    }


def test_held_out_labels_do_not_leak_into_training(book_of, warehouse):
    book = book_of(**make_at_risk_couple())
    predictions_df = learn.learn_churn_language(book, warehouse)
    assert collect_by_key(
        predictions_df, "interaction_id", "data_split", "churn_probability"
    ) == {
        "call-9": ("TEST", 0.5),
        "call-41": ("UNLABELLED", 0.5),
        "call-68": ("UNLABELLED", 0.5),
    }
    assert learn.predict_churn_language(book, warehouse).count() == 3


def test_theme_clusters_are_compact_and_converged(spark, data, warehouse):
    book = load_book(spark, data)
    assignments = collect_by_key(learn.learn_themes(book, warehouse), "interaction_id")
    answered_calls = run_sql(data, statement("answered_calls"))
    calls = [call for call in answered_calls if any(call["summary_vector"] or [])]
    ids = [call["interaction_id"] for call in calls]
    assert assignments.keys() == set(ids)

    points = np.array([call["summary_vector"] for call in calls])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    themes = np.array([assignments[call_id]["theme"] for call_id in ids])
    distances = squared_distances_to_centroids(points, themes)
    assigned_distances = distances[np.arange(len(ids)), themes]
    assert set(themes) == set(range(10))
    assert [
        assignments[call_id]["squared_distance"] for call_id in ids
    ] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == themes).mean() >= 0.98

    topic_by_id = {
        row["interaction_id"]: row["topic"] for row in read_rows(data, "interactions")
    }
    top_topics = [
        topic for topic, _ in Counter(map(topic_by_id.get, ids)).most_common(9)
    ]
    topics = np.array(
        [
            [*top_topics, topic_by_id[call_id]].index(topic_by_id[call_id])
            for call_id in ids
        ]
    )
    topic_distances = squared_distances_to_centroids(points, topics)[
        np.arange(len(ids)), topics
    ]
    assert assigned_distances.sum() <= 1.5 * topic_distances.sum()

    predicted_themes = collect_by_key(
        learn.predict_themes(book, warehouse), "interaction_id", "theme"
    )
    assert [predicted_themes[call_id] for call_id in ids] == list(
        distances.argmin(axis=1)
    )


@pytest.mark.parametrize("directions", [0, 1, 3, 10, 14])
def test_theme_count_equals_distinct_directions_capped_at_ten(
    book_of, warehouse, directions
):
    axes = np.eye(16)[:directions]
    vectors = [*axes.tolist(), *(2 * axes[:1]).tolist() * 200, [0.0] * 16, None]
    assignments = collect_dicts(
        learn.learn_themes(book_of(**make_calls_with_vectors(vectors)), warehouse)
    )
    assert len(assignments) == len(vectors) - 2
    assert {row["theme"] for row in assignments} == set(range(min(directions, 10)))
