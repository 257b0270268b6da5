"""The transformation DAG from raw tables to recommendations."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from holdfast.operators import call_insights, churn, curated, enrichment, rollups
from holdfast.operators.candidates import (
    ELIGIBILITY_RULES,
    EligibilityRule,
    action_candidates,
)
from holdfast.operators.catalog import Action
from holdfast.operators.households import (
    bundle_gaps_from_members,
    household_bundle_gap,
    worklist_entries,
)
from holdfast.operators.keys import KeySet
from holdfast.operators.recommendations import (
    apply_suppressions,
    next_best_actions,
    score_candidates,
    explode_copies,
)
from holdfast.operators.rows import union_by_name
from holdfast.operators.suppression import (
    TriggeredRule,
    conduct_rules,
    exclude_suppressed,
    without_customer_check,
    build_moratorium_suppressions,
    suppression_list,
)
from holdfast.operators.timeline import customer_timeline
from holdfast.plans.parallel import run_concurrently
from holdfast.sources.schemas import CHILD_TABLES
from holdfast.sources.scratch import materialize, materialize_as_parquet
from holdfast.sources.tables import Tables, lookup_by_keys

_PARTY_TABLES = ("parties", *CHILD_TABLES, "action_log")

# The call and customer columns required for candidate generation and suppression.
_CALL_FLAGS = (
    "interaction_id",
    "party_id",
    "parse_success",
    "ai_churn_signal",
    "names_competitor",
    "ai_promised_callback",
)
ACTION_INPUT_COLUMNS = (
    "party_id",
    "household_id",
    "state",
    "age",
    "lobs_held",
    "total_premium",
    "nearest_renewal_days",
    "max_claim_days_open",
    "distressed_bills",
    "sig_churn_language",
    "sig_competitor_mention",
    "churn_risk_score",
    "churn_reason_codes",
)


@dataclass(frozen=True)
class BusinessRules:
    """Business configuration for scoring, action eligibility and conduct rules.

    A rule may read any table of a ``Book``. ``customer_columns`` lists the customer table columns
    that the rules read. ``conduct`` returns the rules in effect at a given time. With ``feed_only``,
    ``moratoriums`` exclude actions from the external feed without marking them as suppressed.
    """

    churn_model: churn.ChurnModel = churn.CHURN_MODEL
    eligibility: Sequence[EligibilityRule] = ELIGIBILITY_RULES
    conduct: Callable[[datetime], Sequence[TriggeredRule]] = conduct_rules
    customer_columns: tuple[str, ...] = ACTION_INPUT_COLUMNS
    exact_age: bool = False
    moratoriums: DataFrame | None = None
    feed_only: bool = False

    @property
    def catalog(self) -> tuple[Action, ...]:
        """The distinct actions that the eligibility rules can propose."""
        return tuple(dict.fromkeys(rule.action for rule in self.eligibility))

    def on(self, table: str, as_of: datetime) -> list[TriggeredRule | EligibilityRule]:
        """Return the conduct and eligibility rules that read ``table``."""
        return [
            rule
            for rule in (*self.conduct(as_of), *self.eligibility)
            if rule.table == table
        ]


class _FilteredTables(Tables):
    """Input tables filtered on first access to the given parties and their households."""

    def __init__(self, tables: Tables, parties: KeySet) -> None:
        self._tables = tables
        self._parties = parties
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def _open(self, table: str) -> DataFrame:
        if table in _PARTY_TABLES:
            return lookup_by_keys(self._tables, table, self._parties)
        if table == "households":
            return lookup_by_keys(
                self._tables, table, KeySet(self["parties"], "household_id")
            )
        return self._tables[table]


class Book:
    """All tables derived from one set of input tables at a point in time.

    Each table is a cached property whose plan is built on first access. Accessing a table built on
    ``accounts`` also counts the parties to size its tasks. Accessing tables from ``blocks`` onward
    also triggers Spark jobs to materialize reused inputs. ``using`` overrides any table with a
    precomputed one, which lets jobs build each layer on the published output of the previous layer.
    """

    def __init__(
        self, tables: Tables, as_of: datetime, rules: BusinessRules = BusinessRules()
    ) -> None:
        self.tables = tables
        self.as_of = as_of
        self.rules = rules
        self._stored: dict[str, DataFrame] = {}

    def using(self, **overrides: DataFrame) -> Book:
        """Return a copy with the named tables overridden and downstream tables built from them."""
        if unknown_names := [name for name in overrides if not hasattr(Book, name)]:
            raise ValueError(f"a book has no table {', '.join(unknown_names)}")
        return self._variant(self.tables, overrides)

    def over(self, tables: Tables) -> Book:
        """Return a copy with different input tables, keeping existing overrides."""
        return self._variant(tables, {})

    def named(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested derived tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def with_stored(self, *names: str) -> Book:
        """Return a book with the named tables eagerly materialized, unless already stored."""
        lazy_tables = self.named(*(name for name in names if name not in self._stored))
        if not lazy_tables:
            return self
        jobs = {name: partial(materialize, df) for name, df in lazy_tables.items()}
        return self.using(
            **run_concurrently(next(iter(lazy_tables.values())).sparkSession, jobs)
        )

    def with_calls_stored(self, *extra_columns: str) -> Book:
        """Return a book with the enriched calls eagerly materialized, so replies are parsed once.

        Keeps only the flags used for scoring, plus any ``extra_columns``.
        """
        if "enriched_calls" in self._stored:
            return self
        call_flags = self.enriched_calls.selectExpr(*_CALL_FLAGS, *extra_columns)
        return self.using(enriched_calls=materialize(call_flags))

    def with_readings_stored(self) -> Book:
        """Like ``with_calls_stored``, but keep all columns for jobs that display call content."""
        if "enriched_calls" in self._stored:
            return self
        return self.using(enriched_calls=materialize_as_parquet(self.enriched_calls))

    def with_shared_inputs_stored(self) -> Book:
        """Materialize the call flags and renewals shared by scores, candidates and suppressions."""
        if "renewals" in self._stored or "policies" in self._stored:
            return self.with_calls_stored()
        jobs = {
            "book": self.with_calls_stored,
            "renewals": lambda: materialize(self.renewals),
        }
        results = run_concurrently(self.tables["parties"].sparkSession, jobs)
        return results["book"].using(renewals=results["renewals"])

    def with_customers_stored(self, *extra_columns: str) -> Book:
        """Return a book with the call flags and the customer table eagerly materialized.

        Action generation reads both several times. The customer table is pruned to the columns the
        rules read, plus any ``extra_columns``.
        """
        book = self.with_shared_inputs_stored()
        if "customer_360" not in book._stored:
            columns = dict.fromkeys(self.rules.customer_columns + extra_columns)
            book = book.using(
                customer_360=materialize(book.customer_360.selectExpr(*columns))
            )
        return book.using(customers=book.customer_360)

    def narrowed_to(self, parties: KeySet) -> Book:
        """Return a new book with the same ``as_of`` and rules, and inputs filtered to ``parties``."""
        return Book(_FilteredTables(self.tables, parties), self.as_of, self.rules)

    def restricted_to(self, parties: KeySet) -> Book:
        """Return a book for a subset of parties.

        Their customer rows match those in the full book. Bundle gaps also depend on other household
        members, so they still come from the full book.
        """
        party_book = self.narrowed_to(parties)
        if "enriched_calls" in self._stored:
            calls = parties.pick(self.enriched_calls)
        else:
            calls = enrichment.deduplicate_calls(party_book.tables["interactions"])
            calls = enrichment.enrich_call_subset(calls, self.tables["model_replies"])
        return party_book.using(enriched_calls=calls, bundle_gaps=self.bundle_gaps)

    def condense(self, activity: DataFrame) -> DataFrame:
        """Apply ``compact_activity``, retaining every interaction that triggers a rule."""
        rule_conditions = [
            rule.condition for rule in self.rules.on("interactions", self.as_of)
        ]
        return rollups.compact_activity(activity, rule_conditions, self.as_of)

    @property
    def can_condense(self) -> bool:
        """True if no rule references the interaction text columns, which ``activity`` omits."""
        rules = self.rules.on("interactions", self.as_of)
        return not re.search(
            rf"\b({'|'.join(rollups.TEXT_COLUMNS)})\b", repr(rules), re.IGNORECASE
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The parties with a known household."""
        return curated.curate_customers(
            self.tables["parties"],
            self.tables["households"],
            self.as_of,
            self.rules.exact_age,
        )

    @cached_property
    def policies(self) -> DataFrame:
        """The curated policies."""
        return curated.curate_policies(
            self.tables["policies"], self.renewals, self.as_of
        )

    @cached_property
    def renewals(self) -> DataFrame:
        """The policies pending renewal, compared with their policyholders' quotes."""
        return curated.curate_renewals(self.tables["policies"], self.quotes)

    @cached_property
    def claims(self) -> DataFrame:
        """The curated claims."""
        return curated.curate_claims(self.tables["claims"], self.as_of)

    @cached_property
    def billing(self) -> DataFrame:
        """The curated bills."""
        return curated.curate_billing(self.tables["billing"], self.as_of)

    @cached_property
    def web_sessions(self) -> DataFrame:
        """The curated web visits."""
        return curated.curate_web_sessions(self.interactions)

    @cached_property
    def quotes(self) -> DataFrame:
        """The curated quotes."""
        return curated.curate_quotes(self.tables["premium_quotes"])

    @cached_property
    def interactions(self) -> DataFrame:
        """The curated interactions."""
        return curated.curate_interactions(self.tables["interactions"])

    @cached_property
    def enriched_calls(self) -> DataFrame:
        """The calls that have a model reply, joined to its parsed fields."""
        calls = enrichment.deduplicate_calls(self.interactions)
        return enrichment.join_reply_fields(calls, self.tables["model_replies"])

    @cached_property
    def activity(self) -> DataFrame:
        """The interactions, compacted to the data that scoring and rules still need.

        Once this table is stored, scoring and rules read it instead of the interactions.
        """
        return self.condense(rollups.as_activity(self.interactions))

    @cached_property
    def call_sentiment(self) -> DataFrame:
        """The parsed calls with their dates and model-assigned sentiment."""
        dated_calls = call_insights.with_call_dates(
            self.enriched_calls, self.interactions
        )
        return call_insights.select_parsed_calls(dated_calls)

    @cached_property
    def accounts(self) -> DataFrame:
        """The customer profiles with their policy, claim, billing and quote rollups."""
        return rollups.with_rollups(
            self.customers.selectExpr(*churn.PROFILE_COLUMNS),
            rollups.policy_rollup(self.policies),
            rollups.claim_rollup(self.claims),
            rollups.billing_rollup(self.billing),
            rollups.quote_rollup(self.quotes),
            party_count=self._party_count,
        )

    @cached_property
    def customer_features(self) -> DataFrame:
        """The per-customer features used to compute churn signals."""
        return churn.customer_features(
            self.accounts,
            rollups.interaction_rollup(self._source("interactions"), self.as_of),
            enrichment.ai_signals(self.enriched_calls),
            party_count=self._party_count,
        )

    @cached_property
    def customer_360(self) -> DataFrame:
        """One scored row per customer."""
        return churn.customer_360(self.customer_features, self.rules.churn_model)

    @cached_property
    def timeline(self) -> DataFrame:
        """The event timeline for all parties."""
        return customer_timeline(
            self.policies, self.claims, self.billing, self.interactions, self.quotes
        )

    @cached_property
    def bundle_gaps(self) -> DataFrame:
        """The lines of business that each household lacks."""
        return household_bundle_gap(self.customers, self.tables["policies"])

    @cached_property
    def suppressions(self) -> DataFrame:
        """All suppressed party and action pairs."""
        return self._blocks(self.rules.conduct(self.as_of))

    @cached_property
    def blocks(self) -> DataFrame:
        """The suppressions applied to candidates. They do not depend on any score."""
        if "suppressions" in self._stored:
            return self.suppressions
        return materialize(
            self._blocks(without_customer_check(self.rules.conduct(self.as_of)))
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The actions that each customer is eligible for."""
        book = self._for_actions
        table_names = {"customer_360", *(rule.table for rule in self.rules.eligibility)}
        return action_candidates(
            {n: book._source(n) for n in table_names}, self.rules.eligibility
        )

    @cached_property
    def scored_actions(self) -> DataFrame:
        """The candidates with their value and urgency."""
        return score_candidates(self.candidates, self.rules.catalog)

    @cached_property
    def counted_actions(self) -> DataFrame:
        """The unranked recommendations with duplicates collapsed into counts, for aggregation."""
        return score_candidates(
            apply_suppressions(*self._candidates_and_blocks), self.rules.catalog
        )

    @cached_property
    def flagged_actions(self) -> DataFrame:
        """The recommendation rows before ranking."""
        return explode_copies(self.counted_actions)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Each customer's actions, marked recommended or suppressed and ranked."""
        return next_best_actions(*self._candidates_and_blocks, self.rules.catalog)

    @cached_property
    def allowed_actions(self) -> DataFrame:
        """The feed for external systems: unsuppressed actions with their expected value."""
        candidates, suppressions = self._candidates_and_blocks
        if self.rules.feed_only and self.rules.moratoriums is not None:
            customers = self._for_actions.customers
            moratorium_suppressions = build_moratorium_suppressions(
                customers, self.rules.moratoriums, self.as_of
            )
            suppressions = union_by_name([suppressions, moratorium_suppressions])
        allowed_candidates = exclude_suppressed(candidates, suppressions)
        return score_candidates(allowed_candidates, self.rules.catalog).selectExpr(
            "party_id",
            "action_type",
            "evidence_ref",
            "channel",
            "expected_value",
            "nba_score",
        )

    @cached_property
    def worklist(self) -> DataFrame:
        """The unranked retention worklist entries."""
        book = self.with_stored("customer_360")
        gaps = book._stored.get("bundle_gaps") or bundle_gaps_from_members(
            book.customer_360
        )
        return worklist_entries(book.customer_360, gaps)

    @cached_property
    def _party_count(self) -> int:
        stored_df = self._stored.get("accounts") or self._stored.get("customers")
        return (stored_df or self.tables["parties"]).count()

    @cached_property
    def _for_actions(self) -> Book:
        book = self.with_customers_stored()
        if "bundle_gaps" in book._stored:
            return book
        return book.using(bundle_gaps=bundle_gaps_from_members(book.customer_360))

    @cached_property
    def _candidates_and_blocks(self) -> tuple[DataFrame, DataFrame]:
        if self._stored.keys() & {"suppressions", "blocks"}:
            return self.candidates, self.blocks
        # Compute suppressions concurrently with customer scoring.
        book = self.with_shared_inputs_stored()
        jobs = {"candidates": lambda: book.candidates, "blocks": lambda: book.blocks}
        results = run_concurrently(self.tables["parties"].sparkSession, jobs)
        return results["candidates"], results["blocks"]

    def _blocks(self, rules: Sequence[TriggeredRule]) -> DataFrame:
        sources = {
            n: self._source(n) for n in {"customers", *(rule.table for rule in rules)}
        }
        moratoriums = None if self.rules.feed_only else self.rules.moratoriums
        return suppression_list(
            sources, self.tables["action_log"], self.as_of, rules, moratoriums
        )

    def _source(self, name: str) -> DataFrame:
        use_activity = name == "interactions" and "activity" in self._stored
        return self.activity if use_activity else getattr(self, name)

    def _variant(self, tables: Tables, overrides: dict[str, DataFrame]) -> Book:
        book = Book(tables, self.as_of, self.rules)
        book._stored = {**self._stored, **overrides}
        vars(book).update(book._stored)
        return book
