import hashlib
import random

import numpy as np

from tunecast.llm import periodic


def plain_runs(words, shortest):
    """Every lag compared at every place; the smallest period of a stretch counts."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i > first and i - first + lag >= max(shortest, 2 * lag):
                found.setdefault((first - lag, i - first + lag), lag)
            i = max(i, first + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        if words:
            a = rng.randrange(len(words))
            b = a + rng.randrange(1, 9)
            words[b:b] = words[a:b] * rng.randrange(6)
    return words


def test_runs_match_a_comparison_at_every_lag():
    rng = random.Random(7)
    for _ in range(1500):
        words, shortest = random_words(rng), rng.choice([1, 4, 12])
        got = periodic.periodic_runs(np.array(words, np.int64), shortest)
        assert [tuple(r) for r in got.tolist()] == plain_runs(words, shortest)


def test_documents_of_every_kind(spark, monkeypatch):
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "a " * 30, "no repeats here at all", "é x " * 14, "x y " * 6 + "z " * 12]
    texts += [" ".join("abcde"[w] for w in random_words(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = periodic.documents_with_runs(docs)
    want = []
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 12)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        want.append((i % 50, len(words), runs, " ".join(kept)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got) == sorted(want)

    summary = {(r.runs_sha256, r.collapsed_sha256): r for r in periodic.run_summary(found).collect()}
    for _, _, runs, kept in want:
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        row = summary[hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic.run_summary(periodic.documents_with_runs(docs.limit(0))).count() == 0


def test_one_word_repeated_a_million_times_takes_no_quadratic_time():
    assert periodic.periodic_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]
