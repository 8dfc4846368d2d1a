import random

from tunecast.llm import decontamination as d


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, words, vocabulary):
    """A copy with the most edits allowed, each a real one."""
    copy = list(words)
    for _ in range(int(0.2 * len(words) + 1e-9)):
        at = rng.randrange(len(copy))
        cut, put = rng.choice([(1, 1), (1, 0), (0, 1)])
        copy[at:at + cut] = rng.choices(vocabulary, k=put)
    return copy


def test_copies_with_the_most_edits_are_found_at_every_length():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(2000)]
    for length in (1, 3, 6, 12, 30, 100, 300, 600):
        items = [(k, rng.choices(vocabulary, k=length)) for k in range(100)]
        texts = [" ".join(rng.choices(vocabulary, k=50) + edited(rng, words, vocabulary) + rng.choices(vocabulary, k=50)) for _, words in items]
        found = d.ItemIndex(items).matches(iter(texts))
        assert sum(k in dict(pairs) for k, pairs in enumerate(found)) >= 95, length


def test_edited_copies_are_found_and_others_are_not():
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)]
    items = [(k, rng.choices(vocabulary, k=rng.randint(8, 60))) for k in range(80)]
    index = d.ItemIndex(items)
    texts, planted = [], []
    for number, words in items * 3:
        copy = list(words)
        for _ in range(rng.randint(0, int(0.2 * len(words)))):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(2)
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 60)) + copy + rng.choices(vocabulary, k=rng.randint(0, 60))))
        planted.append(number)
    texts += [" ".join(rng.choices(vocabulary, k=200)) for _ in range(200)] + ["", None]
    found = list(index.matches(iter(texts), together=3000))
    assert sum(k in dict(f) for k, f in zip(planted, found)) >= 0.95 * len(planted)
    assert not any(found[len(planted):])
    for text, pairs in zip(texts[::40], found[::40]):
        words = text.split() if text else []
        for number, away in pairs:
            item = items[number][1]
            sizes = range(len(item) - away, len(item) + away + 1)
            assert min(distance(item, words[s:s + n]) for n in sizes for s in range(len(words))) <= away <= 0.2 * len(item)


def test_blocks_and_odd_rows(spark):
    items = [(1, "One two, three four five six seven."), (2, "alpha beta gamma delta epsilon zeta"), (3, "too short"), (None, "x"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one TWO three (four) five six seven ok", "a"), (2, None, "b"), (None, "", "c"), (4, "ALPHA beta gamma delta epsilon zeta", None),
                                  (5, "much too short", "")], "doc_id long, text string, leaks string")
    for size in (5, 1000):
        rows = d.with_leaks(docs, benchmark, "found", size).collect()
        assert {r.doc_id: [tuple(x) for x in r.found] for r in rows} == {1: [(1, 0)], 2: [], None: [], 4: [(2, 0)], 5: [(3, 0)]}
    assert d.without_leaks(docs, benchmark).columns == docs.columns
    assert d.without_leaks(docs, benchmark).count() == 3
    assert d.without_leaks(docs, benchmark.limit(0)).count() == 5
