"""Periodic runs of words: stretches that repeat themselves at a fixed lag, and their removal.

A diagonal of the match table of a text with itself holds the places where words one lag
apart are equal. A run is a stretch of a diagonal long enough to show its period twice.
Following every earlier occurrence of every word is quadratic for frequent words, so a word
opens a diagonal only with its context: for lags from L to 2L - 1 (L = 1, 2, 4 ...) the L words
from it on must have stood there before. Contexts that repeat within half their own length
belong to a shorter period, and any other can stand at most three times in the last 2L words,
so each word follows three earlier occurrences per L and no run is lost. Only words whose
context occurs again stay active for the next L, which in ordinary text are few. Match lengths
then grow along each open diagonal, in steps of powers of two, until the words differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.texts import slices

SHORTEST = 12
# Words handled at once; a longer text is handled on its own.
TOGETHER = 200_000
RUNS = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _names(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per context length L = 1, 2, 4 ...: L, a number per context and the place it last stood at.

    ``words`` are numbers of 0 or more. Equal contexts have equal numbers; a context that
    occurs once gets a negative number of its own and is left out of longer ones.
    """
    n, length = len(words), 1
    alone = -1 - np.arange(n, dtype=np.int64)
    active, value = np.arange(n), words.astype(np.int64)
    while len(active):
        order = np.argsort(value, kind="stable")
        place, value = active[order], value[order]
        same = value[1:] == value[:-1]
        name, before = alone.copy(), np.full(n, -1, np.int64)
        before[place[1:][same]] = place[:-1][same]
        again = np.append(same, False) | np.insert(same, 0, False)
        name[place[again]] = np.cumsum(np.insert(~same, 0, False))[again]
        yield length, name, before
        active = np.flatnonzero(name >= 0)
        active = active[active + length < n]
        active = active[name[active + length] >= 0]
        value = name[active] * n + name[active + length]
        length *= 2


def _match_lengths(names: Sequence[np.ndarray], ahead: np.ndarray, behind: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from each place of ``ahead`` on (or before it) equal those at ``behind``."""
    n, grown = len(names[0]), np.zeros(len(ahead), np.int64)
    for level in range(len(names) - 1, -1, -1):
        step, name = 1 << level, names[level]
        while True:
            x, y = (ahead + grown, behind + grown) if forward else (ahead - grown - step, behind - grown - step)
            inside = (x < n) & (y >= 0)
            equal = inside & (name[np.where(inside, x, 0)] == name[np.where(inside, y, 0)])
            if not equal.any():
                break
            grown[equal] += step
    return grown


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs as rows of start, length and period, by start and then period.

    Words are numbers of 0 or more; a run has at least ``shortest`` words and twice its
    smallest period, and cannot be extended on either side.
    """
    names, places, lags = [], [], []
    for length, name, before in _names(words):
        names.append(name)
        place = np.flatnonzero(before >= 0)
        earlier = before[place]
        for _ in range(3):
            lag = place - earlier
            open_ = (lag >= length) & (lag < 2 * length)
            places.append(place[open_])
            lags.append(lag[open_])
            on = (lag < 2 * length) & (before[earlier] >= 0)
            place, earlier = place[on], before[earlier[on]]
    if not names:
        return np.zeros((0, 3), np.int64)
    place, lag = np.concatenate(places), np.concatenate(lags)
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    first = np.ones(len(place), bool)
    first[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    place, lag = place[first], lag[first]
    start = place - lag - _match_lengths(names, place, place - lag, False)
    end = place + _match_lengths(names, place, place - lag, True)
    enough = end - start >= np.maximum(shortest, 2 * lag)
    found = np.unique(np.stack([start, end, lag], axis=1)[enough], axis=0)
    # A multiple of a period covers the same stretch as the period itself, which sorts first.
    own = np.ones(len(found), bool)
    own[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    start, end, lag = found[own].T
    runs = np.stack([start, end - start, lag], axis=1)
    return runs[np.lexsort((lag, start))]


def _text_runs(texts: Sequence[str | None], shortest: int) -> Iterator[tuple]:
    """A row of ``RUNS`` per text. Texts are numbered together, with words of their own each."""
    numbers, sizes, known = [], [], 0
    for text in texts:
        own: dict[bytes, int] = {}
        ids = [np.fromiter((own.setdefault(w, known + len(own)) for w in part.encode().split()), np.int64)
               for part in slices(text)]
        numbers += ids
        sizes.append(sum(map(len, ids)))
        known += len(own)
    words = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
    runs = periodic_runs(words, shortest)
    starts, lengths, periods = runs.T
    edges = np.concatenate([[0], np.cumsum(sizes)])
    # Words after the first period of a run are repeats: +1 where they begin, -1 where they end.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(starts, edges)
    for k, text in enumerate(texts):
        own = slice(cuts[k], cuts[k + 1])
        at, parts = edges[k], []
        for part in slices(text):
            found = part.encode().split()
            if own.start < own.stop:
                stay = kept[at:at + len(found)].tolist()
                at += len(found)
                found = [w for w, s in zip(found, stay) if s]
            if found:
                parts.append(b" ".join(found))
        yield sizes[k], starts[own] - edges[k], lengths[own], periods[own], b" ".join(parts).decode()


def text_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """Struct of the word count, the runs as three arrays, and the text without their repeats.

    Words are runs of characters other than ASCII white space. ``collapsed`` keeps the words
    that no run repeats, with single spaces between them. Nulls and texts without words have no
    words, no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(RUNS)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows, some, held = [], [], 0
        for text in texts:
            text = text if isinstance(text, str) else None
            some.append(text)
            held += len(text or "")
            if held >= 6 * TOGETHER:
                rows += _text_runs(some, shortest)
                some, held = [], 0
        rows += _text_runs(some, shortest)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RUNS.split(", ")])

    return of(text)


def documents_with_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (structs of start, length, period) and ``collapsed`` of each row."""
    found = docs.select("doc_id", text_runs(F.col("text"), shortest).alias("_r"))
    runs = F.arrays_zip(F.col("_r.starts").alias("start"), F.col("_r.lengths").alias("length"), F.col("_r.periods").alias("period"))
    return found.select("doc_id", "_r.n_words", runs.alias("runs"), "_r.collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of the runs and the collapsed text.

    Of runs of equal length the one that starts first counts, then the one of the smaller
    period; without runs its columns are null.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS l, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_l.start").alias("start"),
        (-F.col("_l.l")).alias("length"), F.col("_l.period").alias("period"),
        F.expr("(-1000 * _l.l) DIV _l.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
