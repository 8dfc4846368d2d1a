"""Property tests: each example is a whole batch of generated rows checked in one Spark job."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunecast.operators import cleaning, lines
from tunecast.sources import schemas

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
names = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=","), max_size=30)


@SETTINGS
@given(st.lists(st.tuples(names, st.integers(1900, 2100), finite, finite, finite), min_size=1, max_size=40))
def test_numbers_survive_line_encoding(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "k long, name string, year int, a double, e double, l double")
    encoded = df.select("k", F.col("year").alias("sent_year"), "a", "e", "l",
                        lines.encode_track_line("name", "year", ["a", "e", "l"]).alias("value"))
    parsed = lines.parse_track_lines(encoded).collect()
    assert len(parsed) == len(rows)
    for r in parsed:
        assert r.error is None
        assert r.value.isascii() and len(r.value.split(",")) == 5
        assert r.year == float(r.sent_year)
        assert r.acousticness == r.a and r.energy == r.e and r.loudness == r.l


text_values = st.one_of(st.none(), st.sampled_from(["", " ", "\t", "\r\n", "nan", " NaN ", "1", "1.0", " 2 ", "x",
                                                    "1e3", "-0.5", "n/a", "?"]), st.text(max_size=8))
double_values = st.one_of(st.none(), st.just(float("nan")), finite)


@SETTINGS
@given(st.lists(st.tuples(text_values, text_values, double_values), min_size=1, max_size=40))
def test_cleaning_is_idempotent_and_partitions_rows(spark, rows):
    base = ("i", "n", "[]", "2001", 2001, 50, "0", "1000", "0.5", "0.5", 0.1, -5.0, 0.2, 0.0, 0.1, 0.1, 120.0, 1, 1)
    data = []
    for k, (name, energy, acoustic) in enumerate(rows):
        r = list(base)
        r[0], r[1], r[9], r[10] = f"id{k}", name, energy, acoustic
        data.append(tuple(r))
    raw = spark.createDataFrame(data, schemas.TRACK_CATALOGUE)
    once = cleaning.blank_to_null(raw)
    assert sorted(map(repr, cleaning.blank_to_null(once).collect())) == sorted(map(repr, once.collect()))
    clean = cleaning.clean_catalogue(raw)
    audit = cleaning.cleaning_audit(raw).first()
    assert audit.rows_before == len(rows) and audit.rows_after == clean.count()
    for r in clean.collect():
        assert all(v is not None for v in r)
        assert not (isinstance(r.acousticness, float) and math.isnan(r.acousticness))


@SETTINGS
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_parsed_lines_cover_every_input_line(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_offset long, value string")
    parsed = lines.parse_track_lines(df)
    counts = parsed.groupBy(F.coalesce("error", F.lit("valid")).alias("s")).count().collect()
    assert sum(r["count"] for r in counts) == len(values)
    bad = parsed.where("error IS NOT NULL").select("year", "acousticness", "energy", "loudness").collect()
    assert all(all(v is None for v in r) for r in bad)
