"""SQL fragments shared by the reference queries (DuckDB dialect)."""


def floor_to(expr: str, size: int) -> str:
    """``expr`` floored to a multiple of ``size`` (also for negative values)."""
    return f"({expr} - ((({expr}) % {size}) + {size}) % {size})"


def parse_fields(text: str) -> str:
    """Select list parsing ``text`` as ``id,ts,vc``: sensor_id, ts, vc, accepted."""
    ok = (
        f"coalesce(len(string_split({text}, ',')) >= 3"
        f" AND string_split({text}, ',')[1] <> ''"
        f" AND regexp_full_match(string_split({text}, ',')[2], '[+-]?[0-9]+')"
        f" AND TRY_CAST(string_split({text}, ',')[2] AS BIGINT) IS NOT NULL"
        f" AND regexp_full_match(string_split({text}, ',')[3], '[+-]?[0-9]+')"
        f" AND TRY_CAST(string_split({text}, ',')[3] AS INTEGER) IS NOT NULL, false)"
    )
    return (
        f"CASE WHEN {ok} THEN string_split({text}, ',')[1] END AS sensor_id, "
        f"CASE WHEN {ok} THEN TRY_CAST(string_split({text}, ',')[2] AS BIGINT) END AS ts, "
        f"CASE WHEN {ok} THEN TRY_CAST(string_split({text}, ',')[3] AS INTEGER) END AS vc, "
        f"{ok} AS accepted"
    )


def watermark_before(delay: int, table: str = "level_readings", order: str = "pt, seq") -> str:
    return f"max(ts) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay + 1}"
