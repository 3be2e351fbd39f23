"""Helpers for writing the reference SQL that states what a job returns.

The SQL is plain ANSI-style text over the source tables by name; the helpers
only format dates and build the few fragments that repeat.
"""

from __future__ import annotations

from datetime import date


def d(value: date) -> str:
    """A DATE literal."""
    return f"DATE '{value.isoformat()}'"


def sql_ratio(a: str, b: str, places: int, scale_inputs: int = 4, precision: int = 10) -> str:
    """a ÷ b rounded to `places`, halves away from zero, NULL when b is 0.

    Both inputs (with at most `scale_inputs` decimals) are scaled to integers
    so the rounding is exact integer arithmetic.
    """
    f = 10**scale_inputs
    p = 10**places
    ai = f"CAST(round(({a}) * {f}) AS HUGEINT)"
    bi = f"CAST(round(({b}) * {f}) AS HUGEINT)"
    q = f"(sign({ai}) * sign({bi}) * ((2 * {p} * abs({ai}) + abs({bi})) // (2 * abs({bi}))))"
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {p} AS DECIMAL({precision},{places})) END)"


def sql_ratio_or_zero(a: str, b: str, places: int = 2, precision: int = 10) -> str:
    return f"coalesce({sql_ratio(a, b, places, precision=precision)}, CAST(0 AS DECIMAL({precision},{places})))"
