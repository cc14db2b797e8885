"""Run reference SQL in DuckDB over the same Parquet tables and compare results.

Rows are compared as multisets after normalising values: floats rounded to a
relative tolerance, lists and dicts made hashable, timestamps made naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ["web_events", "devices", "traffic_log", "player_seasons", "teams", "games",
          "game_details", "actor_films", "matches", "match_details", "medal_awards", "medals",
          "ledger_entries", "ip_ranges"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 9, limit: int = 5) -> str | None:
    """None when the multisets agree, else a short description of the difference."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
