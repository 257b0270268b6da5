"""Tests for key validation, cleansing and identity resolution. Contact details are synthetic."""

import random
from datetime import date

from holdfast.operators.conform import conform_parties
from holdfast.operators.identity import connected_components, identity_clusters
from holdfast.operators.validation import KeyConstraint, validate_keys
from tests.support import assert_same_rows, collect_by_key, collect_dicts, table

OUTCOME_COLUMNS = ("check_name", "rows_checked", "violations", "orphan_values")


def test_key_checks_count_rows_and_sample_orphan_values(book_of):
    book = book_of(
        households=[{"household_id": "H"}],
        parties=[{"party_id": "P", "household_id": "H"}, {}, {"household_id": "h"}],
        policies=[{"party_id": "lost"}] * 5 + [{"party_id": "also lost"}],
        premium_quotes=[
            {"quote_id": "Q", "party_id": p} for p in ("P", None, *"babab")
        ],
    )
    report = collect_by_key(validate_keys(book.tables), *OUTCOME_COLUMNS)
    assert len(report) == 17
    assert report["parties.household_id"] == (3, 2, ["h"])
    assert report["policies.party_id"] == (6, 6, [])
    assert report["premium_quotes.party_id"] == (6, 5, list("aabbb"))
    assert report["premium_quotes.quote_id"] == (7, 6, [])
    assert report["claims.party_id"] == (0, 0, [])


def test_validates_single_foreign_key_on_arbitrary_tables(spark):
    tables = {"parents": spark.range(3), "children": spark.range(5).toDF("parent")}
    report_df = validate_keys(
        tables, [KeyConstraint("children", "parent", KeyConstraint("parents", "id"))]
    )
    assert collect_by_key(report_df, *OUTCOME_COLUMNS) == {
        "children.parent": (5, 2, ["3", "4"])
    }


def test_cleansing_flags_invalid_emails_and_is_idempotent(spark):
    accepted_emails = ["a@b.example", " A@b.c.example ", "a@..example", "  "]
    invalid_emails = [
        "a@example",
        "a@.example",
        "a@example.",
        "@b.example",
        "a b@c.example",
        "a@b@c.example",
    ]
    rows = [
        {"party_id": email, "email": email, "state": " ca"}
        for email in accepted_emails + invalid_emails
    ]
    cleansed_df = conform_parties(table(spark, "parties", *rows))
    assert collect_by_key(cleansed_df, "party_id", "issues") == {
        email: ["BAD_EMAIL"] if email in invalid_emails else []
        for email in accepted_emails + invalid_emails
    }
    assert_same_rows(
        collect_dicts(conform_parties(cleansed_df)), collect_dicts(cleansed_df)
    )


def test_records_match_transitively_but_not_on_blanks(spark):
    birth_date = date(1980, 1, 1)
    records = {
        "c": (birth_date, " Pat@Post.example", None),
        "b": (birth_date, "pat@post.example", "(555) 0100"),
        "a": (birth_date, None, "555-0100"),
        "twin": (date(1981, 1, 1), "pat@post.example", "555-0100"),
        "undated": (None, "pat@post.example", None),
        "crossed": (birth_date, "5550100", None),
        "blank": (birth_date, " ", "n/a"),
        "also blank": (birth_date, "", "none"),
    }
    columns = ("date_of_birth", "email", "phone")
    rows = [
        {"party_id": party_id, **dict(zip(columns, records[party_id]))}
        for party_id in records
    ]
    person_ids = collect_by_key(
        identity_clusters(table(spark, "parties", *rows)), "party_id", "person_id"
    )
    assert person_ids == {
        party_id: "a" if party_id in ("b", "c") else party_id for party_id in records
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1300)),
        *(rng.sample(range(2000, 2400), 2) for _ in range(200)),
    ]
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node int, parent int"
    )
    expected = {node: root for node, root in component_ids.items() if node != root}
    assert collect_by_key(connected_components(edges_df), "node", "parent") == expected
