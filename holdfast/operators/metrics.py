"""Ad hoc metrics across customers and their recommendations.

A customer has many recommendations, so a plain join would fan out and overcount their premium.
To avoid this, recommendations are first aggregated to one row per customer and group.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import named
from holdfast.operators.skew import join_skewed

# SQL templates that combine partial aggregates (sum, count, min, max) into each final aggregate.
_FINAL_AGGREGATES = {
    "sum": "sum({sum})",
    "count": "coalesce(sum({count}), 0)",
    "avg": "try_divide(CAST(sum({sum}) AS double), sum({count}))",
    "min": "min({min})",
    "max": "max({max})",
}


@dataclass(frozen=True)
class Measure:
    """An aggregate (sum, count, avg, min or max) of a customer or recommendation column."""

    aggregate: str
    column: str

    def __post_init__(self) -> None:
        if self.aggregate not in _FINAL_AGGREGATES:
            raise ValueError(
                f"{self.aggregate!r} is none of {', '.join(_FINAL_AGGREGATES)}"
            )

    @property
    def partials(self) -> tuple[str, ...]:
        """The partial aggregates to compute per customer and then combine across customers."""
        return ("sum", "count") if self.aggregate == "avg" else (self.aggregate,)


# Standard named measures.
MEASURES = {
    "action_rows": Measure("count", "action_type"),
    "total_ev": Measure("sum", "expected_value"),
    "avg_urgency": Measure("avg", "urgency"),
    "customers": Measure("count", "party_id"),
    "total_premium": Measure("sum", "total_premium"),
    "avg_churn_risk": Measure("avg", "churn_risk_score"),
}


def metric_query(
    customers: DataFrame,
    recommendations: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Measure] = MEASURES,
    where: str = "TRUE",
) -> DataFrame:
    """Compute ``measures`` grouped by ``dimensions``, which may come from either table.

    ``where`` is a SQL predicate on columns of either table or both. A measure on a customer column
    counts each customer once per group. Customers with no recommendations are excluded.
    """
    action_columns = set(recommendations.columns) - set(customers.columns)
    requested_columns = {
        *dimensions,
        *(measure.column for measure in measures.values()),
    }
    if unknown_columns := requested_columns - action_columns - set(customers.columns):
        raise ValueError(f"neither table has {', '.join(sorted(unknown_columns))}")
    if not measures:
        raise ValueError("name at least one measure")

    pre_join_aggs = {"_rows": "count(*)"}
    customer_aggs = {}
    final_aggs = {}
    for name, measure in measures.items():
        column = measure.column
        partial_aliases = {func: f"_{func}_{column}" for func in measure.partials}
        for func, alias in partial_aliases.items():
            if column in action_columns:
                pre_join_aggs[alias] = f"{func}({column})"
                customer_aggs[alias] = _FINAL_AGGREGATES[func].format(**partial_aliases)
            else:
                dedup_expr = (
                    f"least(count({column}), 1)"
                    if func == "count"
                    else f"first({column})"
                )
                customer_aggs[alias] = dedup_expr
        source_df = recommendations if column in action_columns else customers
        final_expr = _FINAL_AGGREGATES[measure.aggregate].format(**partial_aliases)
        final_aggs[name] = f"CAST({final_expr} AS {_result_type(source_df, measure)})"

    # Pre-aggregation must keep every action column that is a dimension or may appear in the filter.
    group_columns = action_columns & {*dimensions, *re.findall(r"\w+", where.lower())}
    pre_aggregated = recommendations.groupBy("party_id", *sorted(group_columns)).agg(
        *named(pre_join_aggs)
    )
    return (
        join_skewed(pre_aggregated, customers, ["party_id"], "inner")
        .filter(where)
        .groupBy(*dict.fromkeys(["party_id", *dimensions]))
        .agg(*named(customer_aggs))
        .groupBy(*dimensions)
        .agg(*named(final_aggs))
    )


def _result_type(df: DataFrame, measure: Measure) -> str:
    """Return the type of a single-stage aggregate, since each extra stage would widen it."""
    if measure.aggregate == "avg":
        return "double"
    ((_, data_type),) = df.selectExpr(f"{measure.aggregate}({measure.column})").dtypes
    return data_type
