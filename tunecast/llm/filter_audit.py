"""How document filters act together: what each removes under every order of applying them.

Each document is reduced to a mask of the filters it fails. Under an order of the filters it is
removed at the first one that it fails, so all orders that begin with some passed filters and
then that one remove it at the same step. In lexicographic order such orders are neighbours:
their ranks (read from their Lehmer digits) form an interval. A mask's count is therefore added
where an interval begins and taken away where it ends, and one running sum over the ranks gives
the removals of all orders at once. The work after reading the texts depends on the number of
parts and masks only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus, slices
from tunecast.session import ensure_checkpoint_dir

# Few words, few distinct words, many capitals, symbols, and an earlier document with the same text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2
_SYMBOLS = re.compile(r"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MEASURES = ("docs", "good", "toxic")


def text_mask(text: str | None) -> int:
    """Bits 0 to 3 for the filters A to D that a text fails; a null counts as an empty text."""
    total, seen, capitals = 0, set(), 0
    for part in slices(text):
        data = part.encode()
        words = data.split()
        total += len(words)
        seen.update(words)
        capitals += len(data) - len(data.translate(None, _CAPITALS))
    failed = (total < MIN_WORDS, 100 * len(seen) < MIN_DISTINCT_PERCENT * total,
              100 * capitals > MAX_CAPITAL_PERCENT * len(text or ""), _SYMBOLS.search(text or "") is not None)
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def _read(texts: pd.Series) -> pd.DataFrame:
    texts = [t if isinstance(t, str) else "" for t in texts]
    return pd.DataFrame({"mask": [text_mask(t) for t in texts],
                         "digest": [blake2b(t.encode(), digest_size=16).digest() for t in texts]})


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of each document.

    A document fails the last filter if a smaller ``doc_id`` has the same text; one without an
    id neither fails it nor makes others fail. Texts are compared by 128-bit digests. Labels
    may be missing; of several for one document any that is set counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    read_text = F.pandas_udf(_read, "mask int, digest binary")
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), read_text("text").alias("_r"))
    read = read.select("doc_id", "part", "_r.mask", "_r.digest").checkpoint()
    flags = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (read.join(first, ["doc_id", "digest"], "left").join(flags, "doc_id", "left")
            .select("part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def removal_intervals(mask: int, filters: int) -> Iterator[tuple[int, int, int]]:
    """``(step, start, stop)``: at this step the orders ranked start to stop - 1 remove a document.

    Steps count from 1; bit k of ``mask`` is set if the document fails filter k.
    """
    def below(left: tuple[int, ...], start: int, step: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1)
        for digit, k in enumerate(left):
            at = start + digit * width
            if mask >> k & 1:
                yield step, at, at + width
            else:
                yield from below(left[:digit] + left[digit + 1:], at, step + 1)

    if mask:
        yield from below(tuple(range(filters)), 0, 1)


def audit_orders(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, redundant and lost.

    ``masks`` has ``part``, ``mask`` (bit k: fails filter k), ``good`` and ``toxic`` (0 or 1).
    ``filters`` are single letters in ascending order. ``redundant`` are documents that fail
    the step's filter but were removed before it, ``unique_fails`` those that fail no other,
    and ``shapley`` what the filter removes, summed over all orders. Parts without documents
    do not appear.
    """
    spark, n = masks.sparkSession, len(filters)
    ensure_checkpoint_dir(spark)
    counts = masks.groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).checkpoint()
    spans = [(m, *span) for m in range(1 << n) for span in removal_intervals(m, n)]
    spans = spark.createDataFrame(spans, "mask int, step int, start int, stop int")
    ends = counts.join(F.broadcast(spans), "mask").select(
        "part", "step", *_MEASURES, F.expr("inline(array(named_struct('rank', start, 'sign', 1), named_struct('rank', stop, 'sign', -1)))"))
    ends = ends.groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in _MEASURES])

    orders = [(rank, step, "".join(order), order[step - 1])
              for rank, order in enumerate(permutations(filters)) for step in range(1, n + 1)]
    orders = spark.createDataFrame(orders, "rank int, step int, filter_order string, filter string")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    each = F.array(*[F.struct(F.lit(c).alias("filter"), F.lit(1 << k).alias("bit")) for k, c in enumerate(filters)])
    by_filter = counts.select("part", "mask", "docs", F.inline(each)).groupBy("part", "filter").agg(
        F.sum("docs").alias("total"), F.sum(F.when(fails, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("docs")).otherwise(0)).alias("unique_fails"))

    grid = by_filter.join(F.broadcast(orders), "filter").join(ends, ["part", "step", "rank"], "left")
    through_ranks = Window.partitionBy("part", "step").orderBy("rank")
    through_steps = Window.partitionBy("part", "rank").orderBy("step")
    removed = grid.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(through_ranks) for c in _MEASURES})
    return removed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("docs").over(through_steps)).alias("kept"),
        F.col("docs").alias("removed"), (F.col("failing") - F.col("docs")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"), "filter")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text filters over all documents, per source."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    return audit_orders(failure_masks(docs, labels))
