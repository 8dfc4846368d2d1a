"""Reference SQL (DuckDB dialect) stating what the catalogue jobs return.

Each constant is a plain SQL restatement of one job over the landed tables,
registered as views under their table names; the tests compare job and SQL.
"""

from __future__ import annotations

from tunecast.sources.schemas import TRACK_CATALOGUE

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TEXT_NUMBERS = {"explicit": "int", "duration_ms": "int", "danceability": "double", "energy": "double"}
_STUDY = ("year", "popularity", "explicit", "danceability", "energy", "acousticness", "loudness", "valence",
          "instrumentalness", "liveness", "speechiness", "tempo", "key", "mode")
_FEATURES = ("year", "acousticness", "energy", "loudness")


def _normalized(name: str, kind: str) -> str:
    if kind == "string":
        missing = f"{name} IS NULL OR regexp_full_match({name}, '[ \\t\\r\\n]*')"
        if name in _TEXT_NUMBERS:
            missing += f" OR lower(trim({name}, {_WS})) = 'nan'"
        return f"CASE WHEN {missing} THEN NULL ELSE {name} END AS {name}"
    if kind == "double":
        # Compared as text: Parquet min/max statistics omit NaN, which lets DuckDB
        # fold isnan() on a scanned column to false.
        return f"CASE WHEN lower(CAST({name} AS VARCHAR)) = 'nan' THEN NULL ELSE {name} END AS {name}"
    return name


def _cast(name: str, kind: str) -> str:
    t = f"trim({name}, {_WS})"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
    whole = f"regexp_replace({t}, '\\..*$', '')"
    return (f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN CASE WHEN regexp_matches({t}, '[eE]') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) "
            f"WHEN regexp_full_match({whole}, '[+-]?') THEN 0 ELSE TRY_CAST({whole} AS INTEGER) END END AS {name}")


_FIELDS = [(f.name, f.dataType.simpleString()) for f in TRACK_CATALOGUE.fields]
_COLUMNS = ", ".join(n for n, _ in _FIELDS)

BLANK_TO_NULL = "SELECT " + ", ".join(_normalized(n, k) for n, k in _FIELDS) + " FROM track_catalogue"

CAST_CATALOGUE_COLUMNS = ("SELECT " + ", ".join(_cast(n, _TEXT_NUMBERS[n]) if n in _TEXT_NUMBERS else n
                                                 for n, _ in _FIELDS) + f" FROM ({BLANK_TO_NULL})")

DROP_INCOMPLETE_ROWS = (f"SELECT * FROM ({CAST_CATALOGUE_COLUMNS}) WHERE "
                        + " AND ".join(f"{n} IS NOT NULL" for n, _ in _FIELDS))

DROP_DUPLICATE_ROWS = f"SELECT DISTINCT * FROM ({DROP_INCOMPLETE_ROWS})"

NUMERIC_COLUMNS = f"SELECT {', '.join(_STUDY)} FROM ({DROP_INCOMPLETE_ROWS})"

CATALOGUE_SHAPE = (
    "SELECT position, column_name, data_type, (SELECT count(*) FROM track_catalogue) AS rows FROM (VALUES "
    + ", ".join(f"({i + 1}, '{n}', '{k}')" for i, (n, k) in enumerate(_FIELDS))
    + ") AS t(position, column_name, data_type)"
)

CLEANING_AUDIT = (
    f"SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_dropped FROM "
    f"(SELECT count(*) AS n FROM track_catalogue) b, (SELECT count(*) AS n FROM ({DROP_INCOMPLETE_ROWS})) a"
)

CATALOGUE_CSV_ROUNDTRIP = f"SELECT {_COLUMNS} FROM track_catalogue"

BUILD_MODEL_TABLE = f"SELECT popularity AS label, {', '.join(_FEATURES)} FROM ({DROP_INCOMPLETE_ROWS})"

MODEL_TABLE_POSITIONAL_READ = ("SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in ("label", *_FEATURES))
                               + f" FROM ({BUILD_MODEL_TABLE})")

CORRELATION_MATRIX = (
    "SELECT a.c AS col_a, b.c AS col_b, CASE WHEN a.c = b.c THEN CASE WHEN var_pop(a.v) > 0 THEN 1.0 END "
    "WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN greatest(-1.0, least(1.0, covar_pop(a.v, b.v) / "
    "sqrt(var_pop(a.v) * var_pop(b.v)))) END AS corr FROM "
    f"(SELECT row_number() OVER () AS r, * FROM ({NUMERIC_COLUMNS})) t, "
    "LATERAL (SELECT unnest([" + ", ".join(f"'{c}'" for c in _STUDY) + "]) AS c, unnest(["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in _STUDY) + "]) AS v) a, "
    "LATERAL (SELECT unnest([" + ", ".join(f"'{c}'" for c in _STUDY) + "]) AS c, unnest(["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in _STUDY) + "]) AS v) b "
    "GROUP BY a.c, b.c"
)

RANK_FEATURES = (
    "SELECT col_a AS column_name, abs(corr) AS abs_corr, CAST(row_number() OVER "
    "(ORDER BY abs(corr) DESC NULLS LAST, col_a) AS INTEGER) AS rank "
    f"FROM ({CORRELATION_MATRIX}) WHERE col_b = 'popularity'"
)

SELECT_TOP_FEATURES = (
    "SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS rank, column_name, abs_corr "
    f"FROM ({RANK_FEATURES}) WHERE column_name <> 'popularity' ORDER BY rank LIMIT 4"
)

CATALOGUE_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM ({NUMERIC_COLUMNS})"
    for c in _STUDY
)

LABEL_BALANCE = (
    "SELECT target, rows, positives, positives / rows AS positive_rate, "
    "greatest(positives / rows, 1 - positives / rows) AS majority_rate FROM ("
    f"SELECT 'popular' AS target, count(*) AS rows, count(*) FILTER (WHERE popularity > 30) AS positives "
    f"FROM ({DROP_INCOMPLETE_ROWS}) UNION ALL "
    f"SELECT 'explicit', count(*), count(*) FILTER (WHERE explicit = 1) FROM ({DROP_INCOMPLETE_ROWS}))"
)

FIRST_ROWS = (
    "SELECT CAST(row_number() OVER (ORDER BY " + _COLUMNS + ") - 1 AS INTEGER) AS row_pos, "
    "id, name, year, popularity, explicit, valence, acousticness, danceability FROM ("
    f"SELECT * FROM ({DROP_INCOMPLETE_ROWS}) ORDER BY {_COLUMNS} LIMIT 200)"
)

SPLIT_BY_POSITION = (
    "SELECT position, CASE WHEN position < (n * 2) // 3 THEN 'train' ELSE 'test' END AS split, "
    f"popularity AS label, {', '.join(_FEATURES)} FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY id, popularity, year, acousticness, energy, loudness) - 1 AS BIGINT) "
    f"AS position, count(*) OVER () AS n, * FROM ({DROP_INCOMPLETE_ROWS}))"
)

SPLIT_BY_HASH = (
    "SELECT id, popularity, CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 70 "
    f"THEN 'train' ELSE 'test' END AS split FROM ({DROP_INCOMPLETE_ROWS})"
)

BINARIZE_POPULARITY = (f"SELECT label, CASE WHEN label > 30 THEN 1.0 ELSE 0.0 END AS popular "
                       f"FROM ({BUILD_MODEL_TABLE})")

ASSEMBLE_FEATURES = ("SELECT label, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES)
                     + f"] AS features FROM ({BUILD_MODEL_TABLE})")

CONFLICTING_CATALOGUE_IDS = (
    "SELECT id, count(*) AS rows, count(DISTINCT popularity) AS popularities, min(popularity) AS min_popularity, "
    f"max(popularity) AS max_popularity FROM ({DROP_INCOMPLETE_ROWS}) GROUP BY id HAVING count(DISTINCT popularity) > 1"
)
