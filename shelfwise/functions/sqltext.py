"""SQL text for the DuckDB statements kept beside each report.

These strings restate what a report returns in plain SQL, so the tests can
compare the Spark job with an independent formulation. The same exact
half-up rounding is written with HUGEINT arithmetic.
"""


def half_up(n: str, d: str, places: int = 2, scale: int = 0) -> str:
    """DuckDB expression: ``n / d`` rounded half away from zero, as DOUBLE; NULL when d = 0."""
    k = 10**scale
    nn = f"CAST(ROUND(({n}) * {k}) AS HUGEINT)" if scale else f"CAST(({n}) AS HUGEINT)"
    dd = f"CAST(ROUND(({d}) * {k}) AS HUGEINT)" if scale else f"CAST(({d}) AS HUGEINT)"
    p = 10**places
    q = f"((2 * abs({nn}) * {p} + abs({dd})) // (2 * abs({dd})))"
    return (
        f"(CASE WHEN ({dd}) = 0 THEN NULL ELSE "
        f"CAST(sign({nn}) * sign({dd}) * {q} AS DOUBLE) / {p} END)"
    )


def half_up_whole(n: str, d: str, scale: int = 0) -> str:
    """DuckDB expression: ``n / d`` rounded half away from zero to a BIGINT."""
    k = 10**scale
    nn = f"CAST(ROUND(({n}) * {k}) AS HUGEINT)" if scale else f"CAST(({n}) AS HUGEINT)"
    dd = f"CAST(ROUND(({d}) * {k}) AS HUGEINT)" if scale else f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    return f"(CASE WHEN ({dd}) = 0 THEN NULL ELSE CAST(sign({nn}) * sign({dd}) * {q} AS BIGINT) END)"


LIVE = "lower(trim(status)) <> 'cancelled'"
FULFILLED = "lower(trim(status)) NOT IN ('cancelled', 'created')"

UNIQUE_EVENTS = (
    "(SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY web_event_id) = 1)"
)
