"""Sharding along a Hilbert curve.

Several metadata columns are cut into cells of about equal weight, the cells are walked in
the order of a Hilbert curve, and the ordered rows are cut into runs of equal length. Rows
of a shard are then close in every dimension at once, so a filter on any of them skips most
files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus
from tunecast.operators.ordering import with_positions
from tunecast.session import ensure_checkpoint_dir

BITS = 4
SHARDS = 16


def curve_states(dims: int) -> tuple[list[int], list[int]]:
    """Step tables of a Hilbert curve in ``dims`` dimensions.

    A state is the corner at which the curve enters a cell and the axis it runs along.
    Entry ``state * 2**dims + corner`` gives the corner's place on the curve and the state
    inside that sub-cell.
    """
    size = 1 << dims
    turn_left = lambda x, k: ((x << k % dims) | (x >> (dims - k % dims))) & (size - 1)
    gray = [k ^ (k >> 1) for k in range(size)]
    places, states = [], []
    for entry in range(size):
        for axis in range(dims):
            for corner in range(size):
                place = gray.index(turn_left(corner ^ entry, dims - (axis + 1) % dims))
                inner_entry = gray[(place - 1) // 2 * 2] if place else 0
                odd = place - 1 + place % 2 if place else 0
                inner_axis = ((odd + 1) & ~odd).bit_length() - 1 if place else 0
                places.append(place)
                states.append((entry ^ turn_left(inner_entry, axis + 1)) * dims + (axis + inner_axis + 1) % dims)
    return places, states


def curve_index_sql(cells: Sequence[str], bits: int = BITS) -> str:
    """SQL of the place of a cell on the Hilbert curve, from its number in each dimension."""
    dims = len(cells)
    places, states = curve_states(dims)
    corner = " + ".join(f"(shiftright({cell}, bit) & 1) * {1 << k}" for k, cell in enumerate(cells))
    at = f"at.state * {1 << dims} + {corner}"
    return (f"aggregate(sequence({bits - 1}, 0, -1), named_struct('place', 0L, 'state', 0), (at, bit) -> named_struct("
            f"'place', at.place * {1 << dims} + array({', '.join(map(str, places))})[{at}], "
            f"'state', array({', '.join(map(str, states))})[{at}]), at -> at.place)")


def text_cells(df: DataFrame, column: str, bits: int = BITS) -> list[tuple[str, int]]:
    """Least value and number of each cell of a text column, in order of value; 2 ** ``bits`` cells at most.

    Values are counted first, so that a frequent one is a single row. A value's cell is given
    by the share of rows with smaller values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranged = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    offsets = parts.select("part", before(Window.orderBy("part")).alias("offset"), F.sum("n").over(Window.partitionBy()).alias("total"))
    placed = ranged.withColumn("inside", before(Window.partitionBy("part").orderBy("value"))).join(F.broadcast(offsets), "part")
    cells = placed.groupBy(F.expr(f"CAST((offset + inside) * {1 << bits} DIV total AS INT)").alias("cell")).agg(F.min("value").alias("least"))
    return sorted((r.least, r.cell) for r in cells.collect())


def with_cells(df: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> tuple[DataFrame, list[str]]:
    """``df`` with one cell number per dimension, from the distribution of all rows.

    Numbers are cut at approximate quantiles and texts, compared as a whole, at exact ones.
    Nulls go to the first cell.
    """
    kinds = dict(df.dtypes)
    numbers = [d for d in dimensions if kinds[d] != "string"]
    shares = ", ".join(str(k / (1 << bits)) for k in range(1, 1 << bits))
    cuts = df.selectExpr(*(f"percentile_approx(CAST({d} AS DOUBLE), array({shares}), 10000) AS {d}" for d in numbers)).first() if numbers else {}
    passed = lambda bounds, is_passed: F.size(F.filter(F.array(*map(F.lit, bounds)), is_passed)) if bounds else F.lit(0)
    names = {}
    for n, d in enumerate(dimensions):
        value = F.col(d)
        if d in numbers:
            cell = passed(cuts[d], lambda bound: bound < value.cast("double"))
        else:
            cells = text_cells(df, d, bits)
            cell = F.get(F.array(*map(F.lit, [0, *(number for _, number in cells)])), passed([least for least, _ in cells], lambda bound: bound <= value))
        names[f"_cell{n}"] = F.when(value.isNull(), 0).otherwise(cell)
    return df.withColumns(names), list(names)


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: the curve cut into runs whose lengths differ by one at most.

    ``ties`` orders rows of the same cell. Slots count from 0 in each shard. Columns of ``df``
    with these names are replaced.
    """
    celled, cells = with_cells(df.drop("shard", "slot"), dimensions, bits)
    placed = celled.withColumn("_place", F.expr(curve_index_sql(cells, bits))).drop(*cells)
    numbered = with_positions(placed, ["_place", *ties], "_at", "_rows")
    return (numbered.withColumn("shard", F.expr(f"CAST(_at * {shards} DIV _rows AS INT)"))
            .withColumn("slot", F.expr(f"_at - (shard * _rows + {shards - 1}) DIV {shards}")).drop("_place", "_at", "_rows"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one folder per shard, each in curve order."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, ordered by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    slim = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(slim, ["lang", "source", "size"], ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
