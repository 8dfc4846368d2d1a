import random
from itertools import product

from pyspark.sql import functions as F

from tunecast.llm import sharding


def test_curve_visits_neighbouring_cells(spark):
    for dims, bits in ((2, 3), (3, 2), (4, 1)):
        names = [f"c{k}" for k in range(dims)]
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), ", ".join(f"{n} int" for n in names))
        walk = [r[:-1] for r in sorted(cells.withColumn("at", F.expr(sharding.curve_index_sql(names, bits))).collect(), key=lambda r: r.at)]
        assert len({r.at for r in cells.withColumn("at", F.expr(sharding.curve_index_sql(names, bits))).collect()}) == len(walk)
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(walk, walk[1:]))


def test_runs_are_even_and_slots_gapless(spark, scratch):
    rows = [(k if k % 11 else None, ["en", "fr", None][k % 3], k % 7, "x") for k in range(103)] + [(5, "en", 5, "x")] * 4
    df = spark.createDataFrame(rows, "doc_id long, lang string, size int, shard string")
    placed = sharding.hilbert_shards(df, ["lang", "size"], ["doc_id"])
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} == {6, 7}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(df.limit(0), ["lang", "size"], ["doc_id"]).count() == 0
    sharding.write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_texts_are_cut_by_their_whole_value(spark):
    rows = [(f"https://example.org/{k % 40:02}",) for k in range(400)] + [("https://example.org/07",)] * 200 + [(None,), ("",)]
    df = spark.createDataFrame(rows, "source string")
    placed, [name] = sharding.with_cells(df, ["source"])
    cells = {r.source: r[name] for r in placed.distinct().collect()}
    values = sorted(v for v, in rows if v is not None)
    assert cells == {v: values.index(v) * 16 // len(values) for v in set(values)} | {None: 0}
    assert placed.where("source IS NULL").count() == 1
    assert sharding.text_cells(df.limit(0), "source") == []


def test_filters_on_each_dimension_skip_most_files(spark, scratch):
    rng = random.Random(6)
    rows = [(k, f"https://example.org/{rng.randrange(50):02}", rng.randrange(10_000)) for k in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    sharding.write_shards(sharding.hilbert_shards(df, ["source", "size"], ["doc_id"], shards=64), f"{scratch}/shards")
    files = spark.read.parquet(f"{scratch}/shards").groupBy(F.input_file_name()).agg(
        *(f(c).alias(f"{f.__name__}_{c}") for c in ("source", "size") for f in (F.min, F.max))).collect()
    assert len(files) >= 64
    for column, values in (("source", [f"https://example.org/{k:02}" for k in range(50)]), ("size", range(0, 10_000, 200))):
        read = sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for v in values for f in files)
        assert read < 0.3 * len(values) * len(files)
