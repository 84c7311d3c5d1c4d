"""Classify rows against ordered rules and split them into valid and quarantine.

The split uses two complementary filters built from the same rule conditions,
so every input row lands in exactly one side, and both filters are simple
enough for Parquet predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.functions.rules import Rule, passes, reason_column, rejected, sales_rules
from sievekit.schemas import REASON_COLUMN


def _rules(rules: Sequence[Rule] | None) -> Sequence[Rule]:
    return sales_rules() if rules is None else rules


def classify(
    df: DataFrame, rules: Sequence[Rule] | None = None, reason_col: str = REASON_COLUMN
) -> DataFrame:
    """Every row, unchanged, plus the reason of the first rule it breaks (or NULL)."""
    return df.withColumn(reason_col, reason_column(_rules(rules)))


def quarantine(
    df: DataFrame, rules: Sequence[Rule] | None = None, reason_col: str = REASON_COLUMN
) -> DataFrame:
    """Rows that break a rule, with their reason."""
    rs = _rules(rules)
    return df.filter(rejected(rs)).withColumn(reason_col, reason_column(rs))


def valid(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that break no rule, without a reason column."""
    return df.filter(passes(_rules(rules)))


def split(
    df: DataFrame, rules: Sequence[Rule] | None = None, reason_col: str = REASON_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): a partition of ``df``."""
    return valid(df, rules), quarantine(df, rules, reason_col)


def breaking(df: DataFrame, rule: Rule, reason_col: str = REASON_COLUMN) -> DataFrame:
    """Rows for which one rule alone is true, tagged with its reason,
    whatever the other rules say."""
    return df.filter(rule.condition()).withColumn(reason_col, F.lit(rule.reason))
