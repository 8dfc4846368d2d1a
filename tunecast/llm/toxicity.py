"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of a word vector and the vectors of its letter trigrams,
so that inflected, compound or disguised forms of a known insult still count. Very long
words, such as clauses of a script without spaces, are read in pieces. Windows of words,
each overlapping the next, run through the network; attention pools a window's
states into one logit and a text scores as its worst window. The network is trained
with numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus, slices

WINDOW = 48
STRIDE = 36
HIDDEN = 6
WIDTH = 16
TRIGRAMS = 8192
# Longer words are cut into pieces of so many letters, which share some with the next.
LETTERS = 16
SHARED_LETTERS = 8
# Labelled documents the network is fitted on, at most this many of each class.
SAMPLE_PER_CLASS = 1000
# Windows of a text that random choice for training draws from, on average; the highest come from all.
WINDOWS_PER_TEXT = 40
LEAST_TEXTS = 4
EPOCHS = 12
_WORD = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    """Word index and network weights; ``weights`` maps a name to its array."""

    words: dict[str, int]
    weights: dict[str, np.ndarray]


def split_words(text: str) -> list[str]:
    """The words of a text in small letters, very long ones as overlapping pieces."""
    words = _WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LETTERS:
        return words
    return [w[k:k + LETTERS] for w in words for k in range(0, max(1, len(w) - SHARED_LETTERS), LETTERS - SHARED_LETTERS)]


def letter_trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of each ``<word>``, one word after the other, and where each word's begin."""
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    buckets = (codes[:-2] * 7919 + codes[1:-1] * 104_729 + codes[2:] * 1_299_709) % TRIGRAMS
    within = np.ones(len(codes), bool)
    ends = np.cumsum(lengths + 2)
    within[ends - 1] = within[ends - 2] = False
    return buckets[within[:-2]], np.cumsum(lengths) - lengths


def _pick(grams: tuple[np.ndarray, np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of the chosen words only."""
    buckets, starts = grams
    counts = np.diff(starts, append=len(buckets))[chosen]
    begins = np.cumsum(counts) - counts
    return buckets[np.arange(counts.sum()) + np.repeat(starts[chosen] - begins, counts)], begins


def _word_vectors(w: dict[str, np.ndarray], rows: np.ndarray, grams: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each word's own vector and a quarter of the sum of its trigrams' vectors."""
    buckets, starts = grams
    return w["word"][rows] + np.add.reduceat(w["letter"][buckets], starts) / 4 if len(rows) else np.zeros((0, WIDTH), np.float32)


def window_starts(n_words: int) -> range:
    """Starts of the overlapping windows that cover a text of ``n_words``."""
    return range(0, max(1, n_words - WINDOW + STRIDE), STRIDE) if n_words else range(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(gates: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction; ``gates`` is (steps, windows, 3 x hidden) of input sums."""
    steps, n, _ = gates.shape
    state = np.zeros((n, HIDDEN), np.float32)
    states = np.empty((steps, n, HIDDEN), np.float32)
    for t in range(steps):
        inner = state @ recurrent
        both = _sigmoid(gates[t, :, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        fresh = np.tanh(gates[t, :, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((state, update, reset, fresh, inner[:, 2 * HIDDEN:]))
        state = update * state + (1 - update) * fresh
        states[t] = state
    return states


def _back(grads: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input sums and the recurrent weights, given those of the states."""
    d_gates = np.empty((*grads.shape[:2], 3 * HIDDEN), np.float32)
    d_recurrent = np.zeros_like(recurrent)
    carried = np.zeros_like(grads[0])
    for t in range(len(kept) - 1, -1, -1):
        before, update, reset, fresh, inner = kept[t]
        d = grads[t] + carried
        d_fresh = d * (1 - update) * (1 - fresh * fresh)
        d_update = d * (before - fresh) * update * (1 - update)
        d_reset = d_fresh * inner * reset * (1 - reset)
        d_gates[t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
        d_inner = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
        d_recurrent += before.T @ d_inner
        carried = d * update + d_inner @ recurrent.T
    return d_gates, d_recurrent


def _pool(states: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Attention of each step and the logit of each window."""
    attention = np.exp(np.clip(states @ w["attend"], -30, 30)) * mask
    attention /= attention.sum(axis=0)
    return attention, np.einsum("tn,tn->n", attention, states @ w["out"]) + w["bias"]


def _step(w: dict, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the cross entropy over a batch of windows; ``ids`` index ``vectors``, -1 pads."""
    mask = (ids.T >= 0).astype(np.float32)
    inputs = vectors[ids.T] * mask[..., None]
    kept: tuple[list, list] = ([], [])
    ahead = _run(inputs @ w["in_f"] + w["gate_f"], w["rec_f"], kept[0])
    behind = _run((inputs @ w["in_b"] + w["gate_b"])[::-1], w["rec_b"], kept[1])[::-1]
    states = np.concatenate([ahead, behind], axis=2)
    attention, logit = _pool(states, mask, w)
    d_logit = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    value = states @ w["out"]
    d_attend = attention * (value - (attention * value).sum(axis=0)) * d_logit
    d_states = (attention * d_logit)[..., None] * w["out"] + d_attend[..., None] * w["attend"]
    grads = {"bias": d_logit.sum(keepdims=True), "out": np.einsum("tn,tnh->h", attention * d_logit, states),
             "attend": np.einsum("tn,tnh->h", d_attend, states)}
    gates_f, grads["rec_f"] = _back(d_states[..., :HIDDEN], kept[0], w["rec_f"])
    gates_b, grads["rec_b"] = _back(d_states[::-1, :, HIDDEN:], kept[1], w["rec_b"])
    gates_b = gates_b[::-1]
    for side, gates in (("f", gates_f), ("b", gates_b)):
        grads[f"in_{side}"] = np.einsum("tnd,tng->dg", inputs, gates, optimize=True)
        grads[f"gate_{side}"] = gates.sum(axis=(0, 1))
    grads["vectors"] = np.zeros_like(vectors)
    _add_rows(grads["vectors"], ids.T[mask > 0], (gates_f @ w["in_f"].T + gates_b @ w["in_b"].T)[mask > 0])
    return grads


def _add_rows(total: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``total`` that its index names."""
    order = np.argsort(index, kind="stable")
    firsts = np.flatnonzero(np.diff(index[order], prepend=-1))
    total[index[order][firsts]] += np.add.reduceat(rows[order], firsts)


def _log_odds(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    return np.clip(np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1)), -3, 6)


def train(texts: list[str], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Fit the network on texts and 0/1 labels.

    A text's label holds for its worst window only, so each epoch trains toxic texts on
    the window that scores highest and the others on their two highest and a few more.
    The highest are found, and the threshold is set, among all windows, as in scoring.
    Word and trigram vectors start from log-odds, which settle the first choice of
    windows. Words of fewer than ``LEAST_TEXTS`` texts count by their letters alone. One
    class alone gives a constant score.
    """
    rng = np.random.default_rng(seed)
    split = [[w for part in slices(t) for w in split_words(part)] for t in texts]
    known = [k for k, ws in enumerate(split) if ws]
    split, truth = [split[k] for k in known], np.array([labels[k] for k in known], np.float32)
    seen = {1: Counter(), 0: Counter()}
    for ws, label in zip(split, truth):
        seen[int(label)].update(set(ws))
    every = seen[0] + seen[1]
    words = {w: i + 1 for i, (w, n) in enumerate(every.most_common()) if n >= LEAST_TEXTS}
    n_bad = int(truth.sum())
    n_good = len(truth) - n_bad
    normal = lambda *shape, scale=0.2: rng.normal(0, scale, shape).astype(np.float32)
    w = {"word": normal(len(words) + 1, WIDTH, scale=0.05), "letter": normal(TRIGRAMS, WIDTH, scale=0.02),
         "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        w |= {f"in_{side}": normal(WIDTH, 3 * HIDDEN), f"rec_{side}": normal(HIDDEN, 3 * HIDDEN),
              f"gate_{side}": np.zeros(3 * HIDDEN, np.float32)}
    if not n_bad or not n_good:
        w["out"][:] = 0
        w["bias"][:] = 4.0 if n_bad else -4.0
        return ToxicityModel(words, w)

    tokens = list(every)
    index = {token: i for i, token in enumerate(tokens)}
    rows = np.array([words.get(t, 0) for t in tokens])
    grams = letter_trigrams(tokens)
    count = {c: np.array([seen[c][t] for t in tokens], np.float32) for c in (0, 1)}
    known_rows = rows > 0
    w["word"][rows[known_rows], 0] = _log_odds(count[1], count[0], n_bad, n_good)[known_rows] / 2
    by_gram = {c: np.bincount(grams[0], np.repeat(count[c], [len(t) for t in tokens]), TRIGRAMS) for c in (0, 1)}
    w["letter"][:, 0] = _log_odds(by_gram[1], by_gram[0], by_gram[1].sum(), by_gram[0].sum()) / 4

    windows, owner = [], []
    for k, ws in enumerate(split):
        ids = np.array([index[x] for x in ws] + [-1] * WINDOW, np.int32)
        for s in window_starts(len(ws)):
            windows.append(ids[s:s + WINDOW])
            owner.append(k)
    windows, owner = np.array(windows), np.array(owner)
    toxic = truth[owner] == 1
    share = 0.15 * np.minimum(1, WINDOWS_PER_TEXT / np.bincount(owner)[owner])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for epoch in range(EPOCHS):
        if epoch:
            scores = _window_logits(w, _gate_table(w, rows, grams), windows)
        else:
            signal = np.append(_word_vectors(w, rows, grams)[:, 0], 0)
            scores = signal[windows].max(axis=1)
        order = np.lexsort((-scores, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        more = rng.random(len(order)) < share[order]
        chosen = np.concatenate([order[(rank == 0) & toxic[order]], order[((rank < 2) | more) & ~toxic[order]]])
        chosen = rng.permutation(chosen)
        size = min(256, max(16, len(chosen) // 16))
        for at in range(0, len(chosen), size):
            batch = chosen[at:at + size]
            used, ids = np.unique(windows[batch], return_inverse=True)
            ids = ids.reshape(len(batch), WINDOW)
            if used[0] < 0:
                used, ids = used[1:], ids - 1
            buckets, begins = _pick(grams, used)
            vectors = _word_vectors(w, rows[used], (buckets, begins))
            grads = _step(w, vectors, ids, truth[owner[batch]])
            d_vectors = grads.pop("vectors")
            grads["word"], grads["letter"] = np.zeros_like(w["word"]), np.zeros_like(w["letter"])
            _add_rows(grads["word"], rows[used], d_vectors)
            _add_rows(grads["letter"], buckets, np.repeat(d_vectors / 4, np.diff(begins, append=len(buckets)), axis=0))
            step += 1
            for name, g in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    worst = np.full(len(truth), -np.inf, np.float32)
    np.maximum.at(worst, owner, _window_logits(w, _gate_table(w, rows, grams), windows))
    w["bias"] -= _boundary(worst, truth)
    return ToxicityModel(words, w)


def _boundary(scores: np.ndarray, truth: np.ndarray) -> np.float32:
    """The middle of the widest gap among the cuts with the fewest wrong training texts."""
    order = np.argsort(scores, kind="stable")
    ranked, toxic = scores[order], truth[order]
    wrong = np.cumsum(toxic)[:-1] + np.cumsum(1 - toxic[::-1])[::-1][1:]
    gaps = np.diff(ranked)
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[np.argmax(gaps[best])]
    return np.float32((ranked[cut] + ranked[cut + 1]) / 2)


def _gate_table(w: dict[str, np.ndarray], rows: np.ndarray, grams: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Input sums of both directions for each distinct word, and of padding in the last row."""
    vectors = np.concatenate([_word_vectors(w, rows, grams), np.zeros((1, WIDTH), np.float32)])
    return np.concatenate([vectors @ w["in_f"] + w["gate_f"], vectors @ w["in_b"] + w["gate_b"]], axis=1)


def _window_logits(w: dict[str, np.ndarray], table: np.ndarray, windows: np.ndarray, block: int = 1024) -> np.ndarray:
    """Logit of each window; entries index ``table``, -1 pads."""
    out = np.empty(len(windows), np.float32)
    for at in range(0, len(windows), block):
        ids = windows[at:at + block].T
        gates = table[ids]
        ahead = _run(gates[..., :3 * HIDDEN], w["rec_f"])
        behind = _run(gates[::-1, :, 3 * HIDDEN:], w["rec_b"])[::-1]
        out[at:at + block] = _pool(np.concatenate([ahead, behind], axis=2), ids >= 0, w)[1]
    return out


class Scorer:
    """Scores texts in one process, keeping the input sums of words it has met.

    The store of words starts anew when it holds ``most`` of them, which bounds memory
    and changes no score.
    """

    def __init__(self, model: ToxicityModel, most: int = 200_000):
        self.model, self.most = model, most
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.table = np.empty((0, 6 * HIDDEN), np.float32)

    def _learn(self) -> None:
        """Rows of the table for the words indexed since the last call."""
        fresh = list(self.index)[len(self.table):]
        if fresh:
            rows = np.array([self.model.words.get(x, 0) for x in fresh])
            table = _gate_table(self.model.weights, rows, letter_trigrams(fresh))
            self.table = np.concatenate([self.table, table[:-1]])

    def scores(self, texts: Iterator[str | None], together: int = 400_000) -> Iterator[float]:
        """One score per text, 0 for a text without words; about ``together`` words run at once."""
        ids, held = [], 0
        for text in texts:
            if held >= together or len(self.index) > self.most:
                yield from self._judge(ids)
                ids, held = [], 0
                if len(self.index) > self.most:
                    self._forget()
            index, parts = self.index, [np.empty(0, np.int32)]
            for part in slices(text):
                parts.append(np.array(list(map(index.__getitem__, split_words(part))), np.int32))
            ids.append(np.concatenate(parts))
            held += len(ids[-1])
        yield from self._judge(ids)

    def _judge(self, texts: list[np.ndarray]) -> list[float]:
        self._learn()
        counts = [len(window_starts(len(ids))) for ids in texts]
        if not sum(counts):
            return [0.0] * len(texts)
        windows = np.full((sum(counts), WINDOW), -1, np.int32)
        at = 0
        for ids in texts:
            for s in window_starts(len(ids)):
                part = ids[s:s + WINDOW]
                windows[at, :len(part)] = part
                at += 1
        table = np.concatenate([self.table, _gate_table(self.model.weights, np.zeros(0, int), letter_trigrams([]))])
        logits = _window_logits(self.model.weights, table, windows)
        ends = np.cumsum(counts)
        return [float(_sigmoid(logits[e - n:e].max())) if n else 0.0 for n, e in zip(counts, ends)]


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column from 0 to 1; null, empty and wordless texts score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.Series(list(scorer.scores(iter(batch))), dtype="float64")

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class outside the held-out fifth.

    The sample takes the ids with the smallest hashes, so it does not depend on the
    order of rows. Rows without an id, text or label are not used.
    """
    usable = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picks = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(picks[0].unionByName(picks[1]).distinct())
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, marked by whether its id was held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
