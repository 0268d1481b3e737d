"""Table rules (CHECK, NOT NULL, enum, length) evaluated as one array column.

A rule holds when its predicate is true or NULL, as in SQL CHECK constraints.
Rows keep every rule name they break, so quarantined rows carry all reasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    holds: Column


def not_null(name: str, col: str) -> Rule:
    return Rule(name, F.col(col).isNotNull())


def in_range(name: str, col: str, low, high) -> Rule:
    return Rule(name, F.col(col).between(low, high))


def max_length(name: str, col: str, n: int) -> Rule:
    return Rule(name, F.length(F.col(col)) <= n)


def in_domain(name: str, col: str, domain: Sequence[str]) -> Rule:
    return Rule(name, F.col(col).isin(list(domain)))


def at_least(name: str, col: str, low) -> Rule:
    return Rule(name, F.col(col) >= low)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Sorted names of the rules a row breaks; empty when it passes all."""
    holds = [F.coalesce(r.holds, F.lit(True)) for r in rules]
    flagged = [F.when(~h, F.lit(r.name)) for h, r in zip(holds, rules)]
    # Most rows pass, and need no array of flags.
    return F.when(reduce(Column.__and__, holds, F.lit(True)), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*flagged))))


def with_reasons(df: DataFrame, rules: Sequence[Rule], reasons: str = "reasons") -> DataFrame:
    """Add (or extend) the array of broken rule names."""
    found = broken_rules(rules)
    if reasons in df.columns:
        found = F.array_sort(F.array_union(F.col(reasons), found))
    return df.withColumn(reasons, found)


def accepted(df: DataFrame, reasons: str = "reasons") -> DataFrame:
    return df.where(F.size(reasons) == 0).drop(reasons)


def rejected(df: DataFrame, reasons: str = "reasons") -> DataFrame:
    return df.where(F.size(reasons) > 0)


def check_foreign_key(df: DataFrame, col: str, parent: DataFrame, parent_col: str, reason: str, reasons: str = "reasons") -> DataFrame:
    """Flag rows whose non-NULL ``col`` has no parent row; NULL keys pass.

    Implemented as a left join against the distinct parent keys, so the flag is
    added without dropping rows (semi/anti joins split the result instead).
    """
    keys = parent.select(F.col(parent_col).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    keys = keys.withColumn("_fk_found", F.lit(True))
    out = df.join(keys, df[col] == keys["_fk"], "left")
    missing = F.col(col).isNotNull() & F.col("_fk_found").isNull()
    flag = F.when(missing, F.array(F.lit(reason))).otherwise(F.array().cast("array<string>"))
    base = F.col(reasons) if reasons in df.columns else F.array().cast("array<string>")
    return out.withColumn(reasons, F.array_sort(F.array_union(base, flag))).drop("_fk", "_fk_found")
