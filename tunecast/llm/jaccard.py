"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

Sets are handled by size. Two sets of given sizes must share a known number of shingles, so a
small set is listed under each of its subsets of that number: two sets of these sizes under
one subset are similar. A large set has too many subsets. It is listed under its rarest shingles instead, one
more than it may miss, and the inverted lists of these are scanned. The boundary is the largest
size at which the subsets cost less than the scan would, by the list lengths of a sample.

A shingle's place in its set bounds what two sets can share from there on, which drops most of
a list unread. Each list is first compared with its first member. Only members that this does
not bring into one group with it are compared with the others, so a group of many near copies
costs about one comparison a copy and no pairs are formed within it. Similarity is checked on
whole sets.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunecast.llm.graph import connected_components
from tunecast.llm.texts import read_corpus, slices
from tunecast.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
PERCENT = 90
# Texts sampled for shingle frequencies, and the frequent shingles kept of them. Both only
# steer the order in which shingles are listed, never what is found.
SAMPLE_TEXTS = 10_000
FREQUENT = 200_000
# Longs of the sketch that compares members of a list; full sketches have two to four bits a shingle.
SHORT_SKETCH = 4
# Names of texts to read again that are sent to every task; more are matched by a shuffle.
BROADCAST_NAMES = 4_000_000
READ = "n long, digest binary, sketch array<long>, short array<long>, rare array<long>, subsets array<long>"


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z lower-cased.

    A text with fewer words than a shingle has one shingle; one without words has none.
    """
    found, carried, full = [], [], False
    for part in slices(text):
        words = carried + part.encode().lower().split()
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = np.unique(np.fromiter(map(xxh64_intdigest, shingles, repeat(0)), np.uint64))
        full = full or len(hashes) > 0
        found.append(hashes)
        carried = words[max(0, len(words) - shingle_words + 1):]
    if not full and carried:
        return np.array([xxh64_intdigest(b" ".join(carried), 0)], np.uint64)
    return np.unique(np.concatenate(found)) if full else np.zeros(0, np.uint64)


def shared(a: int, b: int, percent: int) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` must share to reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def partners(a: int, percent: int) -> list[tuple[int, int]]:
    """Sizes of other sets that can be similar to one of size ``a``, with the shingles to share."""
    sizes = range(-(-percent * a // 100), 100 * a // percent + 1)
    return [(b, shared(a, b, percent)) for b in sizes if not a == b == shared(a, b, percent)]


def largest_small_set(list_length: float, percent: int) -> int:
    """The size up to which listing subsets costs less than scanning lists of shingles."""
    a = 1
    while True:
        subsets = sum(comb(a, c) for _, c in partners(a, percent) if c <= a)
        listed = a - -(-percent * a // 100) + 1
        if subsets > listed * list_length * a:
            return a - 1
        a += 1


def subset_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """A key per subset of the shingles to share and per pair of sizes."""
    a, total, keys = len(found), int(found.sum(dtype=np.uint64)), []
    for b, c in partners(a, percent):
        if c <= a:
            sizes = b"%d %d" % (min(a, b), max(a, b))
            for left_out in combinations(found.tolist(), a - c):
                keys.append(xxh64_intdigest(b"%d " % ((total - sum(left_out)) % (1 << 64)) + sizes, 1))
    return np.unique(np.array(keys, np.uint64))


def rarest(found: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles a set is listed under, rarest first; ``common`` is sorted, with its ``counts``."""
    often = np.zeros(len(found), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        often = np.where(common[at] == found, counts[at], 0)
    return found[np.lexsort((found, often))[:len(found) - -(-percent * len(found) // 100) + 1]]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _frequent_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Frequent shingles of a bounded sample, their counts, and the median length of their lists."""
    shingles = F.pandas_udf(lambda s: s.map(lambda t: _signed(shingle_set(t, shingle_words))), "array<long>")
    every = -(-texts.count() // SAMPLE_TEXTS) or 1
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct()
    counted = sample.select(F.explode(shingles("text")).alias("shingle")).groupBy("shingle").count()
    top = counted.where("count > 1").orderBy(F.desc("count"), "shingle").limit(FREQUENT).toPandas()
    keys, counts = top["shingle"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    order = np.argsort(keys)
    return keys[order], counts[order], float(np.median(counts)) if len(counts) else 1.0


def _parities(found: np.ndarray, longs: int) -> np.ndarray:
    """A bit per bucket, set if the bucket holds an odd number of the shingles.

    Two of them differ in no more bits than their sets in shingles.
    """
    odd = np.bincount((found % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _reader(common: np.ndarray, counts: np.ndarray, boundary: int, shingle_words: int, percent: int):
    def row(text: str | None) -> tuple:
        found = shingle_set(text, shingle_words)
        n = len(found)
        longs = max(SHORT_SKETCH, 1 << (n // 32).bit_length())
        none = np.zeros(0, np.uint64)
        return (n, blake2b(found.tobytes(), digest_size=16).digest(), _parities(found, longs), _parities(found, SHORT_SKETCH),
                _signed(rarest(found, common, counts, percent) if 100 * n >= percent * (boundary + 1) else none),
                _signed(subset_keys(found, percent) if 0 < n <= boundary else none))

    columns = [c.split()[0] for c in READ.split(", ")]
    return F.pandas_udf(lambda s: pd.DataFrame([row(t if isinstance(t, str) else None) for t in s], columns=columns), READ)


def _fits(a: str, i: str, b: str, j: str, percent: int) -> Column:
    """Can sets of sizes a and b that first meet at places i and j be similar?"""
    return F.expr(f"least({a} - {i}, {b} - {j}) * {100 + percent} >= {percent} * ({a} + {b})")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose sets are similar."""
    side = lambda end: sets.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "sketch", "text_id")])
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    # Where one sketch is twice as long as the other, its halves are laid over each other.
    apart = """aggregate(sequence(1, least(size(sketch_a), size(sketch_b))), 0, (s, k) -> s + bit_count(
        sketch_a[k - 1] ^ sketch_b[k - 1] ^ if(size(sketch_a) > size(sketch_b), sketch_a[k - 1 + size(sketch_b)], 0)
        ^ if(size(sketch_b) > size(sketch_a), sketch_b[k - 1 + size(sketch_a)], 0)))"""
    near = near.where(f"size(sketch_a) NOT IN (size(sketch_b), 2 * size(sketch_b), size(sketch_b) / 2)"
                      f" OR {apart} * {100 + percent} <= (n_a + n_b) * {100 - percent}")
    near = near.select("a", "b", "n_a", "n_b", "text_id_a", "text_id_b").checkpoint()
    wanted = near.select(F.explode(F.array("text_id_a", "text_id_b")).alias("text_id")).distinct().checkpoint()
    if wanted.count() <= BROADCAST_NAMES:
        wanted = F.broadcast(wanted)
    packed = F.pandas_udf(lambda s: s.map(lambda t: shingle_set(t, shingle_words).tobytes()), "binary")
    read = (texts.withColumn("text_id", F.xxhash64("text")).join(wanted, "text_id", "left_semi")
            .dropDuplicates(["text_id"]).select("text_id", packed("text").alias("shingles")).checkpoint())

    @F.pandas_udf("long")
    def common(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                          for a, b in zip(x, y)], dtype=np.int64)

    end = lambda name: read.select(F.col("text_id").alias(f"text_id_{name}"), F.col("shingles").alias(f"shingles_{name}"))
    both = near.join(end("a"), "text_id_a").join(end("b"), "text_id_b")
    return (both.withColumn("common", common("shingles_a", "shingles_b"))
            .where(f"common * {100 + percent} >= {percent} * (n_a + n_b)").select("a", "b").checkpoint())


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    The component is the smallest id reachable through links between rows whose shingle sets
    have a Jaccard similarity of ``percent`` or more; null ids are never the smallest. Nulls and
    texts without words have no shingles and are their own component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("text").where("text IS NOT NULL")
    frequent, counts, list_length = _frequent_shingles(texts, shingle_words)
    read = _reader(frequent, counts, largest_small_set(list_length, percent), shingle_words, percent)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), read("text").alias("r"))
    rows = rows.select("doc_id", "text_id", "r.*").checkpoint()
    sets = rows.where("n > 0").groupBy("digest", "n").agg(
        F.min("doc_id").alias("first_id"), F.min("text_id").alias("text_id"),
        *[F.first(c).alias(c) for c in ("sketch", "short", "rare", "subsets")])
    sets = sets.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    listed = sets.select("id", "n", F.posexplode("rare").alias("place", "key")).union(
        sets.select("id", "n", F.lit(0), F.explode("subsets")))
    lists = listed.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("place", "n", "id")).alias("first"))
    members = listed.join(lists.where("members > 1").drop("members"), "key").checkpoint()
    with_first = members.where("id <> first.id").where(_fits("n", "place", "first.n", "first.place", percent))
    links = _similar(with_first.select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct(),
                     sets, texts, shingle_words, percent)

    # Members that are not yet in one group with the first of their list meet all others of it.
    root = connected_components(links)
    name = lambda column, alias: root.select(F.col("node").alias(column), F.col("root").alias(alias))
    members = members.select("key", "id", "n", "place", F.col("first.id").alias("first_id")).join(
        name("id", "root"), "id", "left").join(name("first_id", "first_root"), "first_id", "left").withColumns(
        {"root": F.coalesce("root", "id"), "first_root": F.coalesce("first_root", "first_id")}).checkpoint()
    open_lists = members.where("root <> first_root").select("key").distinct()
    members = (members.select("key", "id", F.col("n").cast("int"), "place", "root", F.expr("root <> first_root AS apart"))
               .join(open_lists, "key", "left_semi").join(sets.select("id", "short"), "id"))
    rest = members.where("apart").alias("x").join(members.alias("y"), F.expr(
        "x.key = y.key AND x.root <> y.root AND (NOT y.apart OR x.id < y.id)")
        & _fits("x.n", "x.place", "y.n", "y.place", percent) & F.expr(
            f"({' + '.join(f'bit_count(x.short[{k}] ^ y.short[{k}])' for k in range(SHORT_SKETCH))}) * {100 + percent}"
            f" <= (x.n + y.n) * {100 - percent}"))
    links = links.union(_similar(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(),
                                 sets, texts, shingle_words, percent))

    roots = connected_components(links).withColumnRenamed("node", "id")
    rooted = sets.select("digest", "id", "first_id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("digest", "component_id"), "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents of the whole table."""
    return similar_groups(read_corpus(spark, data_dir, "documents"))
