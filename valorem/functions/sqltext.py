"""SQL text for exact arithmetic in DuckDB, used by the reference SQL of the analyses.

DuckDB divides decimals in double precision, so a rounded ratio is written as
integer arithmetic: for integers ``n`` and ``d``, ``n / d`` rounded half away
from zero is ``sign(n) * sign(d) * ((2 * |n| + |d|) // (2 * |d|))``.
"""

from __future__ import annotations


def half_away_div(n: str, d: str) -> str:
    """Integer quotient ``n / d`` rounded half away from zero; NULL when ``d`` is 0."""
    return (f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) "
            f"// NULLIF(2 * abs({d}), 0)))")


def scaled_sum(value: str) -> str:
    """Exact sum of ``value`` in units of 1e-5, as HUGEINT."""
    return f"CAST(sum(CAST({value} AS DECIMAL(18,5))) * 100000 AS HUGEINT)"


def from_units(integer: str, places: int) -> str:
    """An integer count of 10^-places units as DECIMAL(18, places), or BIGINT for 0 places."""
    if places == 0:
        return f"CAST({integer} AS BIGINT)"
    unit = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({integer} AS DECIMAL(18,0)) * {unit} AS DECIMAL(18,{places}))"


def rounded_mean(value: str, places: int) -> str:
    """Mean of the non-NULL ``value`` rounded to ``places`` (at most 5), halves away from zero."""
    d = f"(count({value}) * {10 ** (5 - places)})"
    return from_units(half_away_div(scaled_sum(value), d), places)


def exact_mean(value: str) -> str:
    """Unrounded mean as a double: the exact decimal sum divided by the count."""
    return (f"CAST(sum(CAST({value} AS DECIMAL(18,5))) AS DOUBLE) "
            f"/ NULLIF(count({value}), 0)")


def cents(value: str) -> str:
    """A DECIMAL(18,2) (or whole) amount as an integer number of cents."""
    return f"CAST({value} * 100 AS HUGEINT)"


def forward_pct(next_value: str, value: str) -> str:
    """``round((next / this - 1) * 100, 2)`` exactly, for amounts with at most 2 places."""
    n = f"(({cents(next_value)} - {cents(value)}) * 10000)"
    return from_units(half_away_div(n, cents(value)), 2)


def rounded_quotient(n: str, d: str) -> str:
    """``round(n / d, 0)`` exactly, for amounts with at most 2 places, as BIGINT."""
    return from_units(half_away_div(cents(n), cents(d)), 0)
