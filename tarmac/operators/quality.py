"""Data-quality rules: named SQL predicates that either drop or flag rows.

A rule passes only when its predicate is TRUE; FALSE and NULL both fail, and
NULL results are also counted separately as undecidable. Every rule sees every
input row, even rows another rule drops, so counts do not depend on rule order.

All evaluation is plain column expressions in one projection, so it stays inside
whole-stage code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"
FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A named predicate; ``action`` is ``"drop"`` (row removed) or ``"warn"`` (row kept, flagged)."""

    name: str
    predicate: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (DROP, WARN):
            raise ValueError(f"rule {self.name}: action must be 'drop' or 'warn', got {self.action!r}")

    def column(self) -> Column:
        return F.expr(self.predicate)


def _status_col(rule: Rule) -> str:
    return f"__rule_{rule.name}"


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one nullable boolean column per rule holding the raw predicate value."""
    return df.withColumns({_status_col(r): r.column() for r in rules})


def _failed(rule: Rule) -> Column:
    return ~F.coalesce(F.col(_status_col(rule)), F.lit(False))


def _failed_names(rules: Sequence[Rule]) -> Column:
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(_failed(r), F.lit(r.name)) for r in rules]))


def _passes_drop_rules(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        if r.action == DROP:
            cond = cond & ~_failed(r)
    return cond


def dropped(rules: Sequence[Rule]) -> Column:
    """Whether a drop rule removes the row."""
    return reduce(Column.__or__, [~F.coalesce(r.column(), F.lit(False)) for r in rules if r.action == DROP], F.lit(False))


def _drop_status(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.drop(*[_status_col(r) for r in rules])


def keep_valid(df: DataFrame, rules: Sequence[Rule], flag_column: str | None = FAILED_RULES) -> DataFrame:
    """Rows passing every drop rule, with the names of the warn rules they fail
    in ``flag_column`` (an empty array when none)."""
    ev = evaluate(df, rules)
    kept = ev.where(_passes_drop_rules(rules))
    if flag_column:
        kept = kept.withColumn(flag_column, _failed_names([r for r in rules if r.action == WARN]))
    return _drop_status(kept, rules)


def quarantine(df: DataFrame, rules: Sequence[Rule], flag_column: str = FAILED_RULES) -> DataFrame:
    """Rows failing at least one drop rule, with every rule they fail (drop and
    warn, in rule order). Together with ``keep_valid`` it partitions the input."""
    ev = evaluate(df, rules)
    out = ev.where(~_passes_drop_rules(rules)).withColumn(flag_column, _failed_names(rules))
    return _drop_status(out, rules)


def metrics(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """Rows checked, failed and undecidable per rule, in one aggregation pass.

    Output: dataset, rule, action, n_rows, n_failed, n_null (n_null is included
    in n_failed).
    """
    ev = evaluate(df, rules)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(_failed(r)).alias(f"f{i}"))
        aggs.append(F.count_if(F.col(_status_col(r)).isNull()).alias(f"n{i}"))
    counted = ev.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"f{i}").alias("n_failed"),
            F.col(f"n{i}").alias("n_null"),
        )
        for i, r in enumerate(rules)
    ])
    return counted.select(F.inline(rows))
