"""Removal of repeated passages, after the difference-cover way of building a suffix array.

Only the first ``LENGTH`` bytes of a suffix matter here. Names of prefixes are built from
triples of names a third as long, as the recursion of the algorithm does; a name is a hash of
its triple instead of a rank, so every level is computed where the text is and only the last
is sorted. First the suffixes at the positions of a difference cover are sorted: of any two
equal passages, one of the first ``PERIOD`` bytes lies on the cover in both, so passages
without an equal neighbour there are unique. The remaining suffixes are merged only around
neighbours that agree, and a suffix whose whole prefix equals an earlier one marks a repeat.

Names travel in packed blocks, one per text batch and range of names. Equal names inside a
batch are settled in the batch, so a passage that stands in very many documents sends one name
per batch. Whole copies of a text are settled by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from tunecast.llm.texts import read_corpus, shuffles_removed
from tunecast.session import run_folder

LENGTH = 100
PERIOD = 57
# Every difference modulo the period is one between two of these.
COVER = (1, 2, 4, 14, 33, 37, 44, 53)
# Bytes of text that a task names at a time, and that each range of names stands for.
BATCH_BYTES = 2_000_000


def prefix_names(data: np.ndarray, length: int, together: int = 1 << 15) -> np.ndarray:
    """A 64-bit name of the ``length`` bytes from each position; equal strings have equal names.

    Positions are named ``together`` at a time, so that the arrays stay in the processor's cache.
    """

    def join(*parts: np.ndarray) -> np.ndarray:
        name = np.zeros(len(parts[-1]), np.uint64)
        for part in parts:
            name ^= part[:len(name)]
            name *= np.uint64(0x9E3779B97F4A7C15)
            name ^= name >> np.uint64(29)
        return name

    done = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - length + 1, together):
        names, size = data[start:start + together + length - 1].astype(np.uint64) + np.uint64(1), 1
        while 3 * size <= length:
            names, size = join(names, names[size:], names[2 * size:]), 3 * size
        done.append(join(*(names[at:] for at in range(0, length - size, size)), names[length - size:]))
    return np.concatenate(done)


def pack(block: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """Rows of ``places`` (document, position and perhaps name) as one binary value per block.

    Documents and positions are stored as steps and all numbers as byte planes, so that
    compression leaves little but the names.
    """
    order = np.argsort(block, kind="stable")
    block, places = block[order], places[order]
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    steps = places.copy()
    steps[1:, :2] -= places[:-1, :2]
    steps[starts] = places[starts]
    planes = steps.view(np.uint8).reshape(len(steps), 8 * places.shape[1])
    shrink = ZstdCompressor(level=1).compress
    ends = np.append(starts[1:], len(block))
    return pd.DataFrame({"block": block[starts], "places": [shrink(planes[a:b].T.tobytes()) for a, b in zip(starts, ends)]})


def unpack(values: pd.Series, columns: int) -> np.ndarray:
    """The rows that :func:`pack` put into these binary values."""
    parts, restore = [], ZstdDecompressor().decompress
    for value in values:
        planes = np.frombuffer(restore(value), np.uint8).reshape(8 * columns, -1)
        places = planes.T.copy().view(np.int64)
        places[:, :2] = np.cumsum(places[:, :2], axis=0)
        parts.append(places)
    return np.concatenate(parts)


def _by_place(places: np.ndarray, blocks: int) -> np.ndarray:
    """Block of a document's stretch of text; long documents have many."""
    return (places[:, 0] + places[:, 1] // BATCH_BYTES) % blocks


def _equal_names(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the places whose name another row has, and which of them come after the name's first place."""
    order = np.argsort(places[:, 2])
    same = np.diff(places[order, 2]) == 0
    among = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
    among = among[np.lexsort((places[among, 1], places[among, 0], places[among, 2]))]
    if not len(among):
        return among, np.zeros(0, bool)
    opens = np.append(True, np.diff(places[among, 2]) != 0)
    first = among[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    return among, (places[among, :2] != places[first, :2]).any(axis=1)


def name_places(rows: Iterator[tuple[int, bytes, object]], length: int, pick: Callable, blocks: int,
                with_first: bool, batch_bytes: int) -> Iterator[pd.DataFrame]:
    """Packed names of the picked positions of texts given as (id, bytes, argument of ``pick``).

    Long texts are named in parts that overlap by a prefix less one byte. Places that the
    batch itself shows to be repeated are sent with name 0. ``with_first`` is for the search
    of candidates: the first of equal places counts too, and 32 bits of a name are sent. As
    a block holds the names of a fixed volume of text, few of those agree by chance. Otherwise
    56 bits are sent; if there are over 255 blocks, an odd number, the block tells the others.
    """
    batch, size = [], 0

    def settle() -> pd.DataFrame:
        names = prefix_names(np.frombuffer(b"".join(text for _, _, text, _ in batch), np.uint8), length)
        found, start = [], 0
        for doc_id, offset, text, extra in batch:
            at = pick(offset, len(text) - length + 1, extra)
            found.append(np.column_stack([np.full(len(at), doc_id, np.int64), at + offset, names[at + start].view(np.int64)]))
            start += len(text)
        places = np.concatenate(found)
        among, later = _equal_names(places)
        settled = places[among if with_first else among[later]]
        settled[:, 2] = 0
        sent = np.ones(len(places), bool)
        sent[among[later]] = False
        places = places[sent]
        block = (places[:, 2] >> 32) % blocks
        places[:, 2] &= 0xFFFFFFFF if with_first else (1 << 56) - 1
        places[places[:, 2] == 0, 2] = 1
        return pack(np.concatenate([block, _by_place(settled, blocks)]), np.concatenate([places, settled]))

    for doc_id, data, extra in rows:
        for offset in range(0, len(data) - length + 1, batch_bytes):
            part = data[offset:offset + batch_bytes + length - 1]
            batch.append((doc_id, offset, part, extra))
            size += len(part)
            if size >= batch_bytes:
                yield settle()
                batch, size = [], 0
    if batch:
        yield settle()


def merged(runs: np.ndarray) -> np.ndarray:
    """Runs (from, to) in order, with those that touch joined. No run may lie inside another."""
    runs = np.asarray(runs, np.int64).reshape(-1, 2)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    first = np.append(True, runs[1:, 0] > runs[:-1, 1])[:len(runs)]
    return np.column_stack([runs[first, 0], runs[np.append(first[1:], True)[:len(runs)], 1]])


def repeated_runs(named: DataFrame, blocks: int, with_first: bool, before: int, after: int) -> DataFrame:
    """``doc_id`` and ``runs``: stretches from ``before`` bytes ahead of repeated places to ``after`` behind."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        places = unpack(group["places"], 3)
        settled = places[:, 2] == 0
        named = places[~settled]
        among, later = _equal_names(named)
        found = np.concatenate([places[settled], named[among if with_first else among[later]]])[:, :2]
        return pack(_by_place(found, blocks), found)

    def stretch(group: pd.DataFrame) -> pd.DataFrame:
        places = unpack(group["places"], 2)
        places = places[np.lexsort((places[:, 1], places[:, 0]))]
        edges = np.flatnonzero(np.diff(places[:, 0])) + 1
        documents = np.split(places, edges)
        runs = [merged(np.column_stack([d[:, 1] - before, d[:, 1] + after])).ravel() for d in documents]
        return pd.DataFrame({"doc_id": [d[0, 0] for d in documents], "runs": runs})

    found = named.groupBy("block").applyInPandas(compare, "block long, places binary")
    runs = found.groupBy("block").applyInPandas(stretch, "doc_id long, runs array<long>")
    return runs.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _on_cover(offset: int, n: int, _: object) -> np.ndarray:
    at = np.arange(n)
    return at[np.isin((at + offset) % PERIOD, COVER)]


def _inside(offset: int, n: int, runs: np.ndarray) -> np.ndarray:
    clipped = np.clip(runs - offset, 0, n)
    return np.concatenate([np.arange(a, b) for a, b in clipped] or [np.zeros(0, np.int64)])


def repeated_passages(texts: DataFrame, compared: DataFrame, blocks: int, folder: str,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``digest`` and ``runs``: bytes covered by passages that also start earlier.

    ``texts`` has columns ``doc_id``, ``digest`` and ``data`` (bytes). ``compared`` names the
    rows to look at: one digest per id and one id per digest. Earlier means a smaller id, or
    the same text further left. ``blocks`` says into how many ranges names are divided;
    candidates are written to ``folder``.
    """

    def cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = ZstdDecompressor().decompress
        rows = ((i, restore(data), None) for b in batches for i, data in zip(b["doc_id"], b["data"]))
        yield from name_places(rows, LENGTH - PERIOD + 1, _on_cover, blocks, True, batch_bytes)

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = ZstdDecompressor().decompress
        rows = ((i, restore(data), merged(r)) for b in batches for i, data, r in zip(b["doc_id"], b["data"], b["runs"]))
        yield from name_places(rows, LENGTH, _inside, blocks, False, batch_bytes)

    @F.pandas_udf("binary")
    def compressed(data: pd.Series) -> pd.Series:
        return data.map(ZstdCompressor(level=3).compress)

    packed, key = "block long, places binary", ["doc_id", "digest"]
    # Texts are moved to their ids twice, beside the names.
    texts = texts.where(F.length("data") >= LENGTH).select(*key, compressed("data").alias("data"))
    named = texts.join(compared, key).select("doc_id", "data").mapInPandas(cover, packed)
    near = repeated_runs(named, blocks, True, PERIOD - 1, 1).join(compared, "doc_id")
    near.write.parquet(f"{folder}/candidates")
    near = texts.sparkSession.read.parquet(f"{folder}/candidates")
    named = texts.join(near, key).select("doc_id", "data", "runs").mapInPandas(rest, packed)
    return repeated_runs(named, blocks, False, 0, LENGTH).join(compared, "doc_id").select(*key, "runs")


def remove_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (bytes) of each row.

    Ids order the documents. Rows that repeat an id with the same text count as one document;
    of several texts under one id, one is compared with the other documents and the rest only
    lose whole copies. Rows without an id are left as they are. A null text is empty.

    What is known of each document is written to the shared folder as small tables without texts.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data"), F.sha2(data, 256).alias("digest"))
    long_enough = texts.where(f"doc_id IS NOT NULL AND length(data) >= {LENGTH}")
    with shuffles_removed(spark):
        long_enough.select("doc_id", "digest", F.length("data").alias("size")).write.parquet(f"{folder}/digests")
        digests = spark.read.parquet(f"{folder}/digests")
        blocks = (1 + (digests.agg(F.sum("size")).first()[0] or 0) // batch_bytes) | 1
        firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        firsts.groupBy(F.col("first_id").alias("doc_id")).agg(F.min("digest").alias("digest")).write.parquet(f"{folder}/compared")
        runs = repeated_passages(texts, spark.read.parquet(f"{folder}/compared"), blocks, folder, batch_bytes)
        copies = digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "digest").distinct()
        runs.unionByName(copies.withColumn("runs", F.array().cast("array<long>"))).write.parquet(f"{folder}/found")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for data, r in zip(texts, runs):
            # No runs stand for a text without repeats, an empty list for a copy.
            gone = [] if r is None else merged(r).tolist() if len(r) else [(0, len(data))]
            ends = [0] + [end for _, end in gone]
            kept = b"".join(data[a:b] for a, b in zip(ends, [start for start, _ in gone] + [len(data)]))
            out.append((len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    known = texts.join(spark.read.parquet(f"{folder}/found"), ["doc_id", "digest"], "left")
    return known.select("doc_id", cut("data", "runs").alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what remains."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).drop("kept")
