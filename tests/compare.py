"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("fleet_inventory", "compliance_labels", "arrival_events", "workbook_files")


def register_patch_functions(con) -> None:
    """``patch_count`` and ``patch_ok`` backed by the Python reference decoder."""
    import literal_reference as ref

    con.create_function(
        "patch_count",
        lambda cell, state: ref.count_state(cell, state),
        ["VARCHAR", "VARCHAR"],
        "BIGINT",
        null_handling="special",
    )
    con.create_function(
        "patch_ok", lambda cell: ref.is_ok(cell), ["VARCHAR"], "BOOLEAN", null_handling="special"
    )
    con.create_function(
        "patch_states", lambda cell: ref.text_states(cell), ["VARCHAR"], "VARCHAR[]", null_handling="special"
    )


def duckdb_rows(tables_dir: str, sql: str, patch_functions: bool = False) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    if patch_functions:
        register_patch_functions(con)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, places)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def canonical(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm_value(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_result, duck_result, places: int = 6) -> str | None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = canonical(s_rows, places), canonical(d_rows, places)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
