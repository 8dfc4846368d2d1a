"""Declared schemas of the landed tables and of the files the jobs exchange.

Reading with these schemas (instead of inferring) fixes column types at scan
time, lets Spark prune columns and push filters into Parquet, and makes a
changed upstream layout fail loudly.
"""

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACK_CATALOGUE = _struct(
    ("id", S), ("name", S), ("artists", S), ("release_date", S), ("year", I),
    ("popularity", I), ("explicit", S), ("duration_ms", S), ("danceability", S),
    ("energy", S), ("acousticness", D), ("loudness", D), ("valence", D),
    ("instrumentalness", D), ("liveness", D), ("speechiness", D), ("tempo", D),
    ("key", I), ("mode", I),
)

ARTIST = _struct(("id", S), ("name", S))

LISTED_ALBUM = _struct(
    ("id", S), ("uri", S), ("name", S), ("album_type", S), ("release_date", S),
    ("release_date_precision", S), ("total_tracks", I), ("artists", T.ArrayType(ARTIST)),
)

LISTING_PAGE = _struct(("limit", I), ("offset", I), ("total", I), ("items", T.ArrayType(LISTED_ALBUM)))

RELEASE_POLLS = _struct(
    ("poll_id", L), ("feed", S), ("list_offset", I), ("polled_at", TS),
    ("landed_at", TS), ("http_status", I), ("albums", LISTING_PAGE),
)

TRACK_ITEM = _struct(
    ("uri", S), ("name", S), ("track_number", I), ("disc_number", I),
    ("duration_ms", I), ("explicit", T.BooleanType()),
)

ALBUM_TRACKLISTS = _struct(("album_uri", S), ("fetched_at", TS), ("items", T.ArrayType(TRACK_ITEM)))

TRACK_AUDIO = _struct(
    ("track_uri", S), ("acousticness", D), ("energy", D), ("loudness", D),
    ("danceability", D), ("valence", D), ("tempo", D), ("analyzed_at", TS),
)

TRACK_LINES = _struct(("line_offset", L), ("received_at", TS), ("value", S))

# Catalogue after blank normalisation and casting of the text-number columns.
CLEAN_CATALOGUE = _struct(
    ("id", S), ("name", S), ("artists", S), ("release_date", S), ("year", I),
    ("popularity", I), ("explicit", I), ("duration_ms", I), ("danceability", D),
    ("energy", D), ("acousticness", D), ("loudness", D), ("valence", D),
    ("instrumentalness", D), ("liveness", D), ("speechiness", D), ("tempo", D),
    ("key", I), ("mode", I),
)

# The model table: popularity as label and the four model features, in file order.
MODEL_TABLE = _struct(("label", I), ("year", I), ("acousticness", D), ("energy", D), ("loudness", D))

# The same file read by position, every field as a double.
MODEL_TABLE_POSITIONAL = _struct(
    ("label", D), ("year", D), ("acousticness", D), ("energy", D), ("loudness", D)
)

# The model table written with the position of each row and the side of the split it falls on.
SPLIT_MODEL_TABLE = T.StructType([*MODEL_TABLE_POSITIONAL.fields, *_struct(("position", L), ("split", S)).fields])

TABLES = {
    "track_catalogue": TRACK_CATALOGUE,
    "release_polls": RELEASE_POLLS,
    "album_tracklists": ALBUM_TRACKLISTS,
    "track_audio": TRACK_AUDIO,
    "track_lines": TRACK_LINES,
}
