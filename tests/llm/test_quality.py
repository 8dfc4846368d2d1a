import random
import re
from collections import Counter

from tunecast.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a b", "a b c a b c", "é😀 x y\u000bz", "same\nsame\n \n \nsame"]
    texts += ["".join(rng.choice(["a", "b", "c#", "É"]) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.rule_ledger(docs).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), repr(text)


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (5,)], "failed long")
    assert [r[0] for r in ledger.select(quality.passes("base-1")).collect()] == [True, False, False, False, True, False]
    found = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, "base-1").collect()}
    assert found == {"few_words": (4, 3), "repeated_phrases": (1, 0)}
    assert quality.ablation(ledger.limit(0), "full-1").count() == 0
