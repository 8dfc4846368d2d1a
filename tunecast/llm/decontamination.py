"""Benchmark decontamination: edited copies of benchmark items inside documents.

Both sides are read as words. The CGK walk copies a sequence to a fixed-length string by
reading each word once or twice, as random bits of the step and the word decide; sequences
at a small edit distance then agree in most places. Walks that have met many edits drift
apart, so each round walks only a short way, from another word of the items, and samples a few
places there. An item-sized window that agrees with an item on all of them is a candidate.
Rounds are added until they find the wanted share of edited copies of the items themselves,
whatever their length, and every candidate is checked with the exact edit distance.

Words that no item holds all read as one unknown word. That changes no distance to an item,
and a stretch with more unknown words than an item may differ by cannot be a copy of it, so
most windows are passed over before any walk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus, slices

SIMILARITY = 0.8
# A shorter item is found where it stands word for word, but is no reason to drop a document.
LEAST_WORDS = 5
PLACES = 3
TARGET_RECALL = 0.99
# Least number of edited copies that the recall of a size class is measured on.
TEST_COPIES = 500
# Most steps of a walk; each step reads a word and moves on from it or stays.
STEPS = 24
# Items are matched in blocks of about this many words, so that a task holds a bounded part of them.
BLOCK_WORDS = 1_000_000


def words_of(text: str | None) -> Iterator[list[str]]:
    """Lower-case words without punctuation, in parts of a long text."""
    for part in slices(text):
        part = part.lower()
        for stop in ".,;:!?\"()[]":
            if stop in part:
                part = part.replace(stop, " ")
        yield part.split()


@dataclass
class SizeClass:
    """Items of similar length with each round's first word, walk bits, sampled places and item keys."""

    items: list[int]
    shortest: int
    longest: int
    rounds: list[tuple[int, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]] = field(default_factory=list)


class ItemIndex:
    """Search structure of one block of benchmark items, given as (item id, words)."""

    def __init__(self, items: list[tuple[int, list[str]]], similarity: float = SIMILARITY, seed: int = 11):
        self.ids = [number for number, _ in items]
        self.codes: dict[str, int] = {}
        for _, words in items:
            for word in words:
                self.codes.setdefault(word, len(self.codes) + 1)
        self.words = [np.array([self.codes[w] for w in words], np.int32) for _, words in items]
        self.lists = [words.tolist() for words in self.words]
        self.allowed = [int((1 - similarity) * len(words) + 1e-9) for words in self.words]
        self.classes: list[SizeClass] = []
        for k in sorted(range(len(items)), key=lambda k: len(self.words[k])):
            if not self.classes or len(self.words[k]) > 1.2 * self.classes[-1].shortest:
                self.classes.append(SizeClass([], len(self.words[k]), 0))
            self.classes[-1].items.append(k)
            self.classes[-1].longest = len(self.words[k])
        rng = np.random.default_rng(seed)
        for group in self.classes:
            self._add_rounds(group, rng)

    def _add_rounds(self, group: SizeClass, rng: np.random.Generator) -> None:
        """Rounds until ``TARGET_RECALL`` of copies with the most edits allowed are found."""
        tests = [(k, self._edited(self.words[k], self.allowed[k], rng)) for k in np.resize(group.items, max(TEST_COPIES, min(1000, len(group.items)))).tolist()]
        text = np.concatenate([np.append(w, np.zeros(2 * group.longest, np.int32)) for _, w in tests])
        starts = np.cumsum([0] + [len(w) + 2 * group.longest for _, w in tests[:-1]])
        originals = np.concatenate([np.append(self.words[k], np.zeros(2 * group.longest, np.int32)) for k in group.items])
        firsts = np.cumsum([0] + [len(self.words[k]) + 2 * group.longest for k in group.items[:-1]])
        truth, found = np.array([k for k, _ in tests]), np.zeros(len(tests), bool)
        spare = np.array([self.allowed[k] for k in truth])
        steps = min(STEPS, group.shortest)
        while found.mean() < TARGET_RECALL:
            lead = int(rng.integers(group.shortest - steps // 2))
            bits = rng.random((steps, len(self.codes) + 1)) < 0.5
            bits[:, 0] = True
            # The word a walk starts from always counts, so that most walks end at once.
            places = np.append(0, np.sort(rng.choice(np.arange(1, steps), min(PLACES, steps) - 1, replace=False)))
            keys = self._walk(originals, firsts + lead, bits, places)
            order = np.argsort(keys[-1], kind="stable")
            first = np.zeros(len(self.codes) + 1, bool)
            first[keys[0]] = True
            first[0] = False
            group.rounds.append((lead, bits, places, [first, *(np.unique(k) for k in keys[1:-1]), keys[-1][order]], np.array(group.items)[order]))
            missed = np.flatnonzero(~found)
            inside = np.concatenate([np.arange(starts[t], starts[t] + len(tests[t][1])) for t in missed])
            at, items = self._candidates(text, inside, text[inside], group.rounds[-1])
            owner = np.searchsorted(starts, at + lead, "right") - 1
            found[owner[(truth[owner] == items) & (abs(at - starts[owner]) <= spare[owner])]] = True

    def _edited(self, words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
        """The words with so many of them replaced, left out or put in."""
        copy = words.tolist()
        for _ in range(edits):
            at = int(rng.integers(len(copy)))
            cut, put = ((1, 1), (1, 0), (0, 1))[int(rng.integers(3))]
            copy[at:at + cut] = [0] * put
        return np.array(copy, np.int32)

    def _walk(self, text: np.ndarray, at: np.ndarray, bits: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """Keys of the words met at the first one, two, ... sampled places of each walk."""
        keys, key = [], np.zeros(len(at), np.int64)
        at = at.copy()
        for step in range(places[-1] + 1):
            word = text[at]
            if step in places:
                key = key * (len(self.codes) + 1) + word
                keys.append(key)
            at += bits[step][word]
        return keys

    def _candidates(self, text: np.ndarray, inside: np.ndarray, words: np.ndarray, rounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Where items would start, and the items, for the positions whose walk agrees with theirs on all places.

        ``words`` are those at the positions. Walks end where no item agrees so far.
        """
        lead, bits, places, known, items = rounds
        agrees = np.flatnonzero(known[0][words])
        inside, word = inside[agrees], words[agrees]
        at, key, done = inside + bits[0][word], word.astype(np.int64), 1
        for step in range(1, places[-1] + 1):
            word = text[at]
            if step == places[done]:
                key = key * (len(self.codes) + 1) + word
                near = np.minimum(np.searchsorted(known[done], key), len(known[done]) - 1)
                agrees = (known[done][near] == key) & (word > 0)
                inside, at, key, word = inside[agrees], at[agrees], key[agrees], word[agrees]
                done += 1
            at += bits[step][word]
        low, high = np.searchsorted(known[-1], key), np.searchsorted(known[-1], key, "right")
        count = high - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(inside - lead, count), items[np.repeat(low, count) + nth]

    def _distance(self, item: np.ndarray, region: np.ndarray) -> int:
        """Least edit distance between the item and any stretch of the region."""
        row = np.zeros(len(region) + 1, np.int64)
        column = np.arange(len(region) + 1)
        for k, word in enumerate(item, 1):
            cheapest = np.minimum(row[1:] + 1, row[:-1] + (region != word))
            row = np.minimum.accumulate(np.append(k, cheapest) - column) + column
        return int(row.min())

    def search(self, texts: list[np.ndarray]) -> dict[tuple[int, int], int]:
        """Edit distance of each (text, item) pair found; texts are arrays of word codes."""
        pad = 2 * max((g.longest for g in self.classes), default=0) + 2
        text = np.concatenate([np.append(t, np.zeros(pad, np.int32)) for t in texts] or [np.zeros(0, np.int32)])
        bounds = np.cumsum([0] + [len(t) + pad for t in texts])
        unknown = np.cumsum(np.append(0, text == 0), dtype=np.int32)
        found: dict[tuple[int, int], int] = {}
        for group in self.classes:
            most = max(self.allowed[k] for k in group.items)
            least = max(1, group.shortest - self.allowed[group.items[0]])
            starts = np.flatnonzero((unknown[least:] - unknown[:-least] <= most)[:len(text) - pad + 1])
            inside = self._stretches(starts, group.longest + most)
            inside = inside[text[inside] > 0]
            words = text[inside]
            checked = set()
            for rounds in group.rounds:
                for start, k in zip(*map(np.ndarray.tolist, self._candidates(text, inside, words, rounds))):
                    if (start, k) in checked:
                        continue
                    owner = int(np.searchsorted(bounds, start + rounds[0], "right")) - 1
                    end = bounds[owner + 1] - pad
                    if found.get((owner, k), 1):
                        spare = self.allowed[k]
                        checked.add((start, k))
                        region = text[max(bounds[owner], start - 2 * spare):max(0, min(end, start + len(self.words[k]) + 3 * spare))]
                        # Each word of the item that the region lacks costs an edit.
                        if len(self.words[k]) - sum(map(set(region.tolist()).__contains__, self.lists[k])) > spare:
                            continue
                        checked.update((s, k) for s in range(start - spare, start + spare + 1))
                        away = self._distance(self.words[k], region)
                        if away <= spare:
                            found[owner, k] = min(away, found.get((owner, k), away))
        return found

    def _stretches(self, starts: np.ndarray, size: int) -> np.ndarray:
        """All positions that lie less than ``size`` after one of the sorted starts."""
        room = np.minimum(np.diff(starts, append=starts[-1:] + size), size)
        return np.repeat(starts - np.cumsum(room) + room, room) + np.arange(room.sum())

    def matches(self, texts: Iterator[str | None], together: int = 500_000) -> Iterator[list[tuple[int, int]]]:
        """Item ids found in each text with their distances."""
        held, size = [], 0
        for text in texts:
            parts = [np.fromiter(map(self.codes.get, words, repeat(0)), np.int32, len(words)) for words in words_of(text)]
            held.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
            size += len(held[-1])
            if size >= together:
                yield from self._matches(held)
                held, size = [], 0
        yield from self._matches(held)

    def _matches(self, texts: list[np.ndarray]) -> Iterator[list[tuple[int, int]]]:
        by_text: dict[int, list[tuple[int, int]]] = {}
        for (owner, k), away in self.search(texts).items():
            by_text.setdefault(owner, []).append((self.ids[k], away))
        for k in range(len(texts)):
            yield by_text.get(k, [])


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS, least_words: int = 1) -> Iterator[list[tuple[int, list[str]]]]:
    """Benchmark items in blocks, without those that lack an id or have fewer than ``least_words`` words."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        words = [w for part in words_of(row.text) for w in part]
        if len(words) >= least_words:
            block.append((row.item_id, words))
            held += len(words)
        if held >= block_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", block_words: int = BLOCK_WORDS, least_words: int = 1) -> DataFrame:
    """``docs`` with an array of (item_id, distance) of the benchmark items each text holds.

    Texts are scanned once per block of items. A null text holds none.
    """

    def finder(index: ItemIndex):
        @F.pandas_udf("array<struct<item_id: long, distance: int>>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([[{"item_id": i, "distance": d} for i, d in sorted(x)] for x in index.matches(iter(texts))], dtype=object)
        return find

    found = [finder(ItemIndex(block))(F.col("text")) for block in item_blocks(benchmark, block_words, least_words)]
    none = F.array().cast("array<struct<item_id: long, distance: int>>")
    return docs.withColumn(column, F.concat(*found) if found else none)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document, with the words by which the copy differs."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.distance")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``LEAST_WORDS`` words or more, with their own columns."""
    return with_leaks(docs, benchmark, "_leaks", least_words=LEAST_WORDS).where("size(_leaks) = 0").drop("_leaks")
