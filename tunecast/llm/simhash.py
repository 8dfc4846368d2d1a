"""SimHash near-duplicates: 64-bit fingerprints linked through BK-trees.

Two fingerprints within ``RADIUS`` bits agree on at least one of ``RADIUS + 1`` equal
blocks, so each distinct fingerprint goes to one shard per block, named by the block's
value, and only shards are searched. A shard's fingerprints form a BK-tree, whose
children are keyed by their bit distance to the parent; a search follows only the edges
within the radius. A task holds one tree at a time and reports just the links that join
two groups of its shard, so a group of n near copies gives at most n - 1 links a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunecast.llm.graph import connected_components
from tunecast.llm.texts import read_corpus, slices
from tunecast.session import ensure_checkpoint_dir

RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if more than half of the shingle hashes set it.

    Words are runs of non-white-space, A-Z lower-cased. A text with fewer words than a
    shingle counts as one shingle; one without words, or a null, has fingerprint 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for part in slices(text):
        words = carried + part.encode().lower().split()
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[max(0, len(words) - shingle_words + 1):]
    if not total:
        return xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


class BKTree:
    """Fingerprints in a tree whose edges carry the bit distance between parent and child."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a fingerprint; returns those already held within ``radius`` bits."""
        if self.root is None:
            self.root = (value, {})
            return []
        found, todo = [], [self.root]
        while todo:
            held, children = todo.pop()
            away = (value ^ held).bit_count()
            if away <= radius:
                found.append(held)
            todo.extend(child for edge, child in children.items() if away - radius <= edge <= away + radius)
        held, children = self.root
        while True:
            away = (value ^ held).bit_count()
            if away not in children:
                children[away] = (value, {})
                return found
            held, children = children[away]


def _shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of each shard's BK-tree; rows arrive sorted by shard, which may span batches."""
    shard = None
    for batch in batches:
        links = []
        for name, value in zip(batch["shard"].tolist(), batch["fingerprint"].tolist()):
            if name != shard:
                shard, tree, parent = name, BKTree(), {}
            value &= (1 << 64) - 1
            parent[value] = value
            for near in tree.add(value, radius):
                root = near
                while parent[root] != root:
                    parent[root] = parent[parent[root]]
                    root = parent[root]
                if root != parent[value]:
                    parent[root] = parent[value]
                    links.append((value, near))
        yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, blocks: int = RADIUS + 1) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    ``distinct`` has a long column ``fingerprint``. With more than ``radius + 1`` blocks
    a shard is named by every choice of ``blocks - radius`` of them: more copies of each
    fingerprint, but far smaller shards, for corpora of billions of texts. The links
    found are the same.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    names = ", ".join(f"xxhash64({k}, fingerprint & {mask}L)" for k, mask in enumerate(signed))
    sharded = distinct.select("fingerprint", F.explode(F.expr(f"array({names})")).alias("shard"))
    return (sharded.repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(lambda batches: _shard_links(batches, radius), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each row of ``docs``.

    The component is the smallest id reachable through links of at most ``radius`` bits;
    ids that are null are never the smallest. Texts without words share fingerprint 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Repeated rows of an id that stays are reduced to one. Rows without an id stay, as
    nothing tells them apart from one another.
    """
    groups = near_duplicate_groups(docs, radius, shingle_words)
    kept = (groups.where("doc_id = component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("_repeats")))
    named = docs.join(kept, "doc_id").select(*(docs[c] for c in docs.columns), "_repeats")
    once = named.where("NOT _repeats").drop("_repeats")
    repeated = named.where("_repeats").drop("_repeats").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id IS NULL"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document in hexadecimal, with its group of near duplicates."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
