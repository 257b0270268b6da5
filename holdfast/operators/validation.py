"""Primary and foreign key checks.

Each table is scanned once, regardless of the number of checks. All key values are unioned into a
single aggregation that counts their primary and foreign key occurrences, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import case_when, named, record, explode_records
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import top_per_group
from holdfast.sources.schemas import RAW_TABLES, get_id_column
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Tables, create_small_table

# A check with more violations than this reports only the count.
MAX_LISTED_ORPHANS = 5


@dataclass(frozen=True)
class KeyConstraint:
    """A uniqueness constraint on a column, or a foreign key constraint if ``parent`` is set.

    Nulls are skipped in an ``optional`` foreign key and count as violations otherwise.
    """

    table: str
    column: str
    parent: KeyConstraint | None = None
    optional: bool = False

    @property
    def name(self) -> str:
        """The check name shown in the report."""
        return f"{self.table}.{self.column}"

    @property
    def kind(self) -> str:
        """The constraint type shown in the report."""
        return "REFERENCE" if self.parent else "UNIQUE"


_PRIMARY_KEYS = {
    table: KeyConstraint(table, get_id_column(table)) for table in RAW_TABLES
}

RAW_KEY_CONSTRAINTS = (
    *_PRIMARY_KEYS.values(),
    KeyConstraint("parties", "household_id", _PRIMARY_KEYS["households"]),
    KeyConstraint("policies", "party_id", _PRIMARY_KEYS["parties"]),
    KeyConstraint("claims", "policy_id", _PRIMARY_KEYS["policies"]),
    KeyConstraint("claims", "party_id", _PRIMARY_KEYS["parties"]),
    KeyConstraint("billing", "policy_id", _PRIMARY_KEYS["policies"]),
    KeyConstraint("billing", "party_id", _PRIMARY_KEYS["parties"]),
    KeyConstraint("interactions", "party_id", _PRIMARY_KEYS["parties"]),
    KeyConstraint(
        "interactions", "related_policy_id", _PRIMARY_KEYS["policies"], optional=True
    ),
    KeyConstraint(
        "interactions", "related_claim_id", _PRIMARY_KEYS["claims"], optional=True
    ),
    KeyConstraint(
        "premium_quotes", "party_id", _PRIMARY_KEYS["parties"], optional=True
    ),
)


def validate_keys(
    tables: Tables, keys: Sequence[KeyConstraint] = RAW_KEY_CONSTRAINTS
) -> DataFrame:
    """Report each constraint's row count, violation count and, if there are few, orphan values."""
    results = _count_violations_by_value(tables, keys)
    spark = results.sparkSession
    # Aggregate non-orphan values into one row per check, and keep one row per orphan value.
    sum_exprs = {
        column: f"sum({column})" for column in ("checked", "repeats", "orphans")
    }
    results = materialize(
        results.groupBy(
            "check_no", *named({"orphan": "IF(orphans > 0, value, NULL)"})
        ).agg(*named(sum_exprs))
    )
    listable_orphans = results.filter(
        f"orphan IS NOT NULL AND orphans <= {MAX_LISTED_ORPHANS}"
    )
    examples = top_per_group(
        listable_orphans, ["check_no"], ["orphan"], MAX_LISTED_ORPHANS, "place"
    )
    # Add a row per check so that checks on empty tables still appear in the report.
    checks = create_small_table(
        spark,
        [
            {"check_no": i, "check_name": key.name, "kind": key.kind}
            for i, key in enumerate(keys)
        ],
        {"check_no": "int", "check_name": "string", "kind": "string"},
    )
    orphan_lists = examples.selectExpr(
        "check_no", "array_repeat(orphan, int(orphans)) AS listed"
    )

    violation_count = "coalesce(sum(repeats + orphans), 0)"
    orphan_values = "sort_array(flatten(collect_list(listed)))"
    report_exprs = {
        "check_name": "max(check_name)",
        "kind": "max(kind)",
        "rows_checked": "coalesce(sum(checked), 0)",
        "violations": violation_count,
        "orphan_values": f"IF({violation_count} <= {MAX_LISTED_ORPHANS}, {orphan_values}, array())",
        "passed": f"{violation_count} = 0",
    }
    return (
        union_by_name([checks, results, orphan_lists])
        .groupBy("check_no")
        .agg(*named(report_exprs))
        .drop("check_no")
    )


def _count_violations_by_value(
    tables: Tables, keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Count checked, duplicate and orphan rows for each key value and applicable constraint."""
    # Each key group is a primary key followed by the foreign keys that reference it.
    primary_keys = dict.fromkeys(key.parent or key for key in keys)
    key_groups = [
        [pk, *(key for key in keys if key.parent == pk)] for pk in primary_keys
    ]

    records_by_table: dict[str, list[dict[str, str]]] = {}
    for group_index, key_group in enumerate(key_groups):
        for key_index, key in enumerate(key_group):
            position = {"family": str(group_index), "member": str(key_index)}
            records_by_table.setdefault(key.table, []).append(
                position | {"value": f"string({key.column})"}
            )
    key_values = union_by_name(
        tables[name].selectExpr(explode_records(records))
        for name, records in records_by_table.items()
    )
    count_exprs = {
        f"rows_{i}": f"count_if(member = {i})" for i in range(max(map(len, key_groups)))
    }

    def build_group_expr(key_group: list[KeyConstraint]) -> str:
        struct_exprs = (
            record(
                {
                    "check_no": str(keys.index(key)),
                    **_violation_exprs(key, f"rows_{key_index}"),
                }
            )
            for key_index, key in enumerate(key_group)
            if key in keys
        )
        return f"array({', '.join(struct_exprs)})"

    results_expr = case_when(
        (f"family = {i}", build_group_expr(group)) for i, group in enumerate(key_groups)
    )
    value_counts = key_values.groupBy("family", "value").agg(*named(count_exprs))
    return value_counts.selectExpr("value", f"inline({results_expr})")


def _violation_exprs(key: KeyConstraint, count_column: str) -> dict[str, str]:
    """Build SQL expressions for a key value's checked, duplicate and orphan row counts.

    ``count_column`` counts the value in the checked column; ``rows_0`` counts it in the primary key.
    """
    if key.parent is None:
        duplicates_expr = (
            f"IF(value IS NULL, {count_column}, greatest({count_column} - 1, 0))"
        )
        return {"checked": count_column, "repeats": duplicates_expr, "orphans": "0L"}
    checked_expr = (
        f"IF(value IS NULL, 0, {count_column})" if key.optional else count_column
    )
    orphans_expr = f"IF(value IS NULL OR rows_0 = 0, {checked_expr}, 0)"
    return {"checked": checked_expr, "repeats": "0L", "orphans": orphans_expr}
