"""Ordered quality rules.

A rule names a reason and a condition that is true for a row to reject. Rules
are tried in order and the first true condition gives the row its reason. A
condition that is NULL (for example ``total_amount < 0`` on a NULL total) does
not reject: only a true condition does.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievekit.schemas import REASON_COLUMN


@dataclass(frozen=True)
class Rule:
    """A named rejection condition. ``condition`` builds the Column lazily so a
    rule can be defined before any Spark session exists."""

    reason: str
    condition: Callable[[], Column]


def is_null(column: str, reason: str | None = None) -> Rule:
    """Reject rows where ``column`` is NULL."""
    return Rule(reason or f"{column} null", lambda: F.col(column).isNull())


def below_zero(column: str, reason: str | None = None) -> Rule:
    """Reject rows where ``column`` is strictly below zero. NULL, NaN-free zero
    and negative zero pass."""
    return Rule(reason or f"negative {column}", lambda: F.col(column) < F.lit(0))


def is_true(column: str, reason: str) -> Rule:
    """Reject rows where a boolean flag column is true (NULL passes)."""
    return Rule(reason, lambda: F.col(column))


@dataclass(frozen=True)
class RepeatRule(Rule):
    """Reject repeats: of the rows that pass the earlier rules and share ``key``,
    all but the one with the greatest ``newest``. Rows without a key pass.

    One row cannot tell, so ``operators.repeats`` flags the rows first.
    """

    key: str = ""
    newest: str = ""


def repeated(key: str, newest: str, reason: str | None = None) -> RepeatRule:
    """Reject all but the ``newest`` row of each ``key``."""
    return RepeatRule(reason or f"repeated {key}", lambda: F.col(repeat_flag(key)), key, newest)


def repeat_flag(key: str) -> str:
    """The column that tells whether a row repeats ``key``."""
    return f"__sievekit_repeats_{key}"


def configured(settings: Sequence[Mapping[str, str]]) -> tuple[Rule, ...]:
    """Rules from plain settings, in order. Each has a ``reason`` and either
    ``when``, a SQL condition for rows to reject, or ``repeats`` and ``keep``: the
    key that may not repeat and the column whose greatest value stays."""

    def rule(entry: Mapping[str, str]) -> Rule:
        if "repeats" in entry:
            return repeated(entry["repeats"], entry["keep"], entry["reason"])
        return Rule(entry["reason"], lambda: F.expr(entry["when"]))

    return tuple(rule(entry) for entry in settings)


# The sales preset: a missing customer key first, then a negative total.
NULL_CUSTOMER_REASON = "customer_id null"
NEGATIVE_TOTAL_REASON = "negative total_amount"
MALFORMED_REASON = "malformed row"


def sales_rules() -> tuple[Rule, ...]:
    """The sales preset, in order: a NULL customer key, then a total below zero."""
    return (
        is_null("customer_id", NULL_CUSTOMER_REASON),
        below_zero("total_amount", NEGATIVE_TOTAL_REASON),
    )


def landed_sales_rules(malformed_flag: str = "malformed") -> tuple[Rule, ...]:
    """Rules for sales parsed from landed files: an unparsable line first."""
    return (is_true(malformed_flag, MALFORMED_REASON), *sales_rules())


def reason_column(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose condition is true, else NULL."""
    if not rules:
        return F.lit(None).cast("string")
    expr = F.when(rules[0].condition(), F.lit(rules[0].reason))
    for rule in rules[1:]:
        expr = expr.when(rule.condition(), F.lit(rule.reason))
    return expr


def rejected(rules: Sequence[Rule]) -> Column:
    """True when any rule rejects the row, for use in a filter.

    Written as an OR of the raw conditions so that Parquet can use it as a
    pushed filter. Where no condition is true the result is false or NULL, and
    a filter drops both, so NULL conditions never reject.
    """
    expr = None
    for rule in rules:
        cond = rule.condition()
        expr = cond if expr is None else (expr | cond)
    return F.lit(False) if expr is None else expr


def passes(rules: Sequence[Rule]) -> Column:
    """True when no rule rejects the row; the exact complement of ``rejected``.

    Each condition is negated null-safely (``NOT c OR c IS NULL``), which keeps
    NULL totals valid and still pushes down to the Parquet reader.
    """
    expr = None
    for rule in rules:
        cond = rule.condition()
        ok = (~cond) | cond.isNull()
        expr = ok if expr is None else (expr & ok)
    return F.lit(True) if expr is None else expr


__all__ = [
    "Rule",
    "is_null",
    "below_zero",
    "is_true",
    "RepeatRule",
    "repeated",
    "repeat_flag",
    "configured",
    "sales_rules",
    "landed_sales_rules",
    "reason_column",
    "rejected",
    "passes",
    "REASON_COLUMN",
    "NULL_CUSTOMER_REASON",
    "NEGATIVE_TOTAL_REASON",
    "MALFORMED_REASON",
]
