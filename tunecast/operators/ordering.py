"""Ordered previews, dense row positions, and reproducible train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.session import ensure_checkpoint_dir

_ROW_BITS = 33


def first_rows(df: DataFrame, order: Sequence[str], n: int, columns: Sequence[str]) -> DataFrame:
    """The first n rows in the stated order, numbered from 0 as ``row_pos``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows), so
    only n rows per partition travel; the numbering then runs on those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select((F.row_number().over(w) - 1).cast("int").alias("row_pos"), *columns)


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                   total: str | None = None) -> DataFrame:
    """Number rows 0..n-1 in the given order without funnelling them into one task.

    Rows are range-partitioned and sorted by the order, tagged with their partition
    and in-partition index, and checkpointed so the numbering is fixed. Per-partition
    counts (one row per partition, a bounded table) give each partition's offset.
    Optionally adds the total row count as column ``total``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part_of = F.shiftright("_row", _ROW_BITS)
    counts = tagged.groupBy(part_of.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    in_part = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), part_of == F.col("_part")).withColumn(
        name, (F.col("_offset") + in_part).cast("bigint")
    )
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_row", "_part", "_offset", "_total")


def hash_fraction(key: Column, seed: str = "42") -> Column:
    """0..99 from the first 8 hex digits of MD5('seed:key'): stable across runs and partitionings."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def hash_split(df: DataFrame, key: str = "id", seed: str = "42", train_percent: int = 70) -> DataFrame:
    """Adds ``split``: 'train' for rows whose key hashes below ``train_percent``, else 'test'.

    Rows with the same key always fall on the same side, whatever the partitioning.
    """
    return df.withColumn(
        "split", F.when(hash_fraction(F.col(key), seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def position_split(df: DataFrame, order: Sequence[str], train_fraction_num: int = 2,
                   train_fraction_den: int = 3) -> DataFrame:
    """Adds ``position`` and ``split``: the first floor(num * n / den) positions train."""
    positioned = with_positions(df, order, total="_n_rows")
    cut = F.expr(f"(_n_rows * {int(train_fraction_num)}) div {int(train_fraction_den)}")
    return positioned.withColumn(
        "split", F.when(F.col("position") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_n_rows")
