"""Comparison helpers shared by the tests."""

import math

import duckdb

TABLES = ("track_catalogue", "release_polls", "album_tracklists", "track_audio", "track_lines")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)
