import random

import numpy as np
import pytest

from tunecast.llm import jaccard


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(docs):
    """Smallest id reachable, by comparing every pair."""
    sets = [plain_set(t) for _, t in docs]
    group = [None] * len(docs)
    for start in sorted(range(len(docs)), key=lambda k: (docs[k][0] is None, docs[k][0])):
        todo = [start] if group[start] is None else []
        while todo:
            x = todo.pop()
            if group[x] is None:
                group[x] = start
                todo += [y for y in range(len(docs)) if sets[x] and group[y] is None
                         and 100 * len(sets[x] & sets[y]) >= 90 * len(sets[x] | sets[y])]
    return [(d, len(s), docs[g][0]) for (d, _), s, g in zip(docs, sets, group)]


def edited(rng, words, times):
    """Copies of made-up text with random words changed, dropped or added."""
    words = list(words)
    for _ in range(times):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "One", "two words", "a b c", "A b  c", "a b c d"]
    for size in (11, 13, 18, 21, 22, 30, 45, 80, 160):
        base = [f"w{rng.randrange(60)}" for _ in range(size)]
        passage = [f"p{i}" for i in range(size // 2)]
        texts += [edited(rng, base, rng.randrange(0, 2 + size // 25)) for _ in range(25)]
        texts += [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(size // 2)]) for _ in range(5)]
    docs = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    docs += [docs[0], (None, texts[-1]), (None, None)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")
    got = [tuple(r) for r in jaccard.similar_groups(frame).collect()]
    assert sorted(got, key=str) == sorted(plain_components(docs), key=str)


def test_small_sets_under_a_common_subset_are_similar():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = rng.integers(0, 2**63, rng.integers(1, 24)).astype(np.uint64)
        b = np.unique(np.concatenate([a[rng.integers(0, 3):], rng.integers(0, 2**63, rng.integers(0, 3)).astype(np.uint64)]))
        a = np.unique(a)
        if len(b) and set(a.tolist()) != set(b.tolist()):
            both = len(np.intersect1d(a, b))
            met = np.isin(jaccard.subset_keys(a, 90), jaccard.subset_keys(b, 90)).any()
            similar = 100 * both >= 90 * (len(a) + len(b) - both)
            assert met == similar or len(a) == len(b) and met


def test_boundary_grows_with_the_lists():
    sizes = [jaccard.largest_small_set(length, 90) for length in (1, 10, 100, 10_000)]
    assert sizes == sorted(sizes) and sizes[0] >= 9 and sizes[-1] > sizes[0]


def test_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_read_to_the_end(monkeypatch):
    text = " ".join(random.Random(3).choice("ab cd ef gh ij".split()) for _ in range(2000))
    whole = jaccard.shingle_set(text).tolist()
    monkeypatch.setattr(jaccard, "slices", lambda t: (t[k:k + 300] for k in range(0, len(t), 300)))
    assert jaccard.shingle_set(text).tolist() == whole and len(whole) == len(plain_set(text))
