"""Rule lists: ordered (code, condition) pairs evaluated to an array of codes.

A rule fires when its condition is true; a null condition passes, so a rule
never fires on data it cannot judge.  Codes come out in rule order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def codes(rules: Sequence[Rule]) -> Column:
    """array<string> of the codes whose condition is true, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]),
        lambda c: c.isNotNull(),
    )


def missing_text(c: Column) -> Column:
    """Null or empty text."""
    return c.isNull() | (c == F.lit(""))


def missing_number(c: Column) -> Column:
    """Null or zero."""
    return c.isNull() | (c == F.lit(0))
