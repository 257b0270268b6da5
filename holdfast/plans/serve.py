"""Publish the serving tables used by agents and reports.

A full refresh returns a book backed by the written tables, so that downstream layers read them
instead of recomputing them. An incremental refresh computes only the given parties' rows and
rewrites only their buckets.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from holdfast.operators.catalog import action_catalog
from holdfast.operators.guardrails import guardrail_report
from holdfast.operators.households import bundle_gaps_from_members
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import replace_rows, union_by_name
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.curate import CURATED_TABLES
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.worklist import publish_worklist, update_worklist
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

# Warehouse locations of a book's tables. Each group depends on the previous one.
SERVING_TABLES = {
    "customer_360": layout.CUSTOMER_360,
    "timeline": layout.TIMELINE,
    "bundle_gaps": layout.BUNDLE_GAPS,
    "suppressions": layout.SUPPRESSIONS,
}
_RANKED_TABLES = {
    "recommendations": layout.RECOMMENDATIONS,
    "allowed_actions": layout.ALLOWED_ACTIONS,
    "worklist": layout.WORKLIST,
}
TABLE_PATHS = {
    **CURATED_TABLES,
    **SERVING_TABLES,
    "call_sentiment": layout.CALL_SENTIMENT,
    **_RANKED_TABLES,
}

# Tables that depend on the action log, and tables that do not depend on the as-of time.
ACTION_TABLES = ("suppressions", "recommendations", "allowed_actions")
TIME_INDEPENDENT_TABLES = (
    "web_sessions",
    "quotes",
    "interactions",
    "timeline",
    "bundle_gaps",
    "call_sentiment",
)
# Tables that a change to any of a party's rows can affect.
SCORED_TABLES = ("customer_360", "worklist", *ACTION_TABLES)


def published(warehouse: Warehouse, names: Iterable[str] = TABLE_PATHS) -> list[str]:
    """Return the subset of ``names`` whose tables exist in the warehouse."""
    return [name for name in names if warehouse.exists(TABLE_PATHS[name])]


def publish_serving(
    book: Book, warehouse: Warehouse, *names: str, buckets: int | None = None
) -> Book:
    """Overwrite the named tables. Publishing recommendations also publishes the action catalog.

    If ``buckets`` is set, tables with a ``party_id`` are bucketed as in ``Warehouse.publish``.
    """

    def publish_table(name: str) -> DataFrame:
        df = getattr(book, name)
        num_buckets = buckets if "party_id" in df.columns else None
        if name == "worklist":
            publish_worklist(df, warehouse, num_buckets)
            return warehouse.read(layout.WORKLIST)
        return warehouse.publish(TABLE_PATHS[name], df, buckets=num_buckets)

    jobs = {name: partial(publish_table, name) for name in names}
    if "recommendations" in names:
        catalog = action_catalog(warehouse.spark, book.rules.catalog)
        jobs["catalog"] = partial(warehouse.publish, layout.ACTION_CATALOG, catalog)
    written = run_concurrently(warehouse.spark, jobs)
    return book.using(**{name: written[name] for name in names})


def publish_layer(
    book: Book,
    warehouse: Warehouse,
    names: Iterable[str] = SERVING_TABLES,
    unchanged: Collection[str] = (),
    buckets: int | None = None,
) -> Book:
    """Publish the named tables as of ``book.as_of``, along with ``customer_360``,
    ``recommendations`` and every previously published book table not listed in ``unchanged``.
    """
    existing_names = published(
        warehouse, (name for name in TABLE_PATHS if name not in unchanged)
    )
    names = {"customer_360", "recommendations", *names, *existing_names}
    curated = names & CURATED_TABLES.keys()
    ranked = names & _RANKED_TABLES.keys()
    publish = partial(publish_serving, buckets=buckets)

    book = publish_serving(book, warehouse, *curated)
    jobs = {"served": partial(publish, book, warehouse, *(names - curated - ranked))}
    if "suppressions" not in names:
        jobs["blocks"] = lambda: book.blocks
    results = run_concurrently(warehouse.spark, jobs)
    serving_book = results.pop("served")
    return serving_book.using(
        **publish(serving_book.using(**results), warehouse, *ranked).named(*ranked)
    )


def publish_guardrails(book: Book, warehouse: Warehouse) -> DataFrame:
    """Validate the published recommendations against claims and billing, and publish the report."""
    report = guardrail_report(
        warehouse.read(layout.RECOMMENDATIONS), book.claims, book.billing
    )
    return warehouse.publish(layout.GUARDRAIL_REPORT, report)


def replace_parties(
    part: Book, parties: KeySet, warehouse: Warehouse, names: Iterable[str]
) -> None:
    """Replace the parties' rows in the named tables, skipping unpublished tables.

    The new rows come from ``part``, the book restricted to those parties.
    """
    names = published(warehouse, names)
    if _RANKED_TABLES.keys() & names:
        part = part.with_stored("customer_360", "suppressions")

    def update_table(name: str) -> None:
        if name == "worklist":
            update_worklist(parties, part.worklist, warehouse)
        else:
            warehouse.replace(TABLE_PATHS[name], parties, getattr(part, name))

    run_concurrently(
        warehouse.spark, {name: partial(update_table, name) for name in names}
    )


def refresh_parties(
    part: Book,
    parties: KeySet,
    warehouse: Warehouse,
    names: Iterable[str] = TABLE_PATHS,
) -> None:
    """Run ``replace_parties`` on a book ``restricted_to`` the parties, handling household changes.

    Bundle gaps are replaced for both their previous and current households. The customer table
    and the worklist are always refreshed. The customer table is written last because it is the
    only record of the previous households, which a retry needs after an interrupted run.
    """
    names = set(published(warehouse, [*names, "worklist"])) - {"customer_360"}
    has_customers = warehouse.exists(layout.CUSTOMER_360)
    jobs = {}
    if "bundle_gaps" in names or (has_customers and _RANKED_TABLES.keys() & names):
        part = part.with_shared_inputs_stored().with_stored("customer_360")
        existing_df = warehouse.read(layout.CUSTOMER_360)
        updated_df = part.customer_360
        memberships = union_by_name(
            [warehouse.lookup(layout.CUSTOMER_360, parties), updated_df]
        )
        households = KeySet(memberships, "household_id")
        gaps = materialize(
            bundle_gaps_from_members(
                replace_rows(households.pick(existing_df), parties, updated_df)
            )
        )
        part = part.using(bundle_gaps=gaps)
        if "bundle_gaps" in names:
            jobs["homes"] = partial(
                warehouse.replace, layout.BUNDLE_GAPS, households, gaps
            )
    jobs["parties"] = partial(
        replace_parties, part, parties, warehouse, names - {"bundle_gaps"}
    )
    run_concurrently(warehouse.spark, jobs)
    replace_parties(part, parties, warehouse, ["customer_360"])


def expand_to_household_members(
    parties: KeySet, book: Book, warehouse: Warehouse
) -> KeySet:
    """Return the parties plus all members of their current and last published households."""
    all_parties = book.tables["parties"].select("party_id", "household_id")
    memberships = [
        warehouse.lookup(layout.CUSTOMER_360, parties),
        parties.pick(all_parties),
    ]
    households = KeySet(union_by_name(memberships), "household_id")
    return KeySet(
        union_by_name([households.pick(all_parties), parties.rows]), "party_id"
    )
