"""Helpers that spell the feature rules in portable SQL text (DuckDB dialect).

They write the equivalent SQL kept beside each job, which states what the job returns in
plain SQL so tests can compare the two.
"""

from __future__ import annotations


def nn(x: str) -> str:
    """``x`` as a double with NaN turned into NULL."""
    return f"(CASE WHEN isnan(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE END)"


def div(a: str, b: str) -> str:
    """IEEE division: x/0 is ±inf, 0/0 and NaN results NULL."""
    a, b = nn(a), nn(b)
    return (
        f"(CASE WHEN {b} = 0 THEN (CASE WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE END) "
        f"ELSE {nn(f'{a} / {b}')} END)"
    )


def stat(s: str, x: str) -> str:
    x = nn(x)
    return {
        "min": f"min({x})",
        "max": f"max({x})",
        "mean": nn(f"avg({x})"),
        "sum": nn(f"coalesce(sum({x}), 0)"),
        "var": nn(f"var_samp({x})"),
        "size": "count(*)",
        "nunique": f"count(DISTINCT {x})",
    }[s]


def spec_sql(spec: dict, prefix: str) -> list[str]:
    return [f"{stat(s, c)} AS {prefix}{c}_{s.upper()}" for c, stats in spec.items() for s in stats]
