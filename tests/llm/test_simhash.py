import random

import xxhash

from tunecast.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable, by comparing every pair."""
    group = dict.fromkeys(range(len(prints)))
    for start in group:
        if group[start] is None:
            todo, group[start] = [start], start
            while todo:
                x = todo.pop()
                for y in group:
                    if group[y] is None and (prints[x] ^ prints[y]).bit_count() <= 3:
                        group[y] = start
                        todo.append(y)
    return group


def test_fingerprint_matches_plain_count():
    texts = ["", None, "One", "one TWO", "É a b c", "a b\tc\nd e  f", "x " * 50, "Ä Big\u00a0space word here now"]
    assert [simhash.simhash(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_text_is_cut_without_effect(monkeypatch):
    text = " ".join(random.Random(3).choice("ab cd ef gh ij".split()) for _ in range(2000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "slices", lambda t: (t[k:k + 300] for k in range(0, len(t), 300)))
    assert plain_fingerprint(text) == whole == simhash.simhash(text)


def test_links_find_all_pairs_within_the_radius(spark):
    rng = random.Random(1)
    prints = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(60):
        x = rng.getrandbits(64)
        prints.append(x)
        for _ in range(rng.randrange(5)):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << b
            prints.append(x)
    prints = list(dict.fromkeys(prints))
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    want = plain_groups(prints)
    for blocks in (4, 6):
        links = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), blocks=blocks)
        roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
        got = [roots.get(x, x) for x in signed]
        assert all((want[i] == want[j]) == (got[i] == got[j]) for i in want for j in range(i))


def test_groups_and_deduplication_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, None, "c"), (7, "", "c"), (None, text, None), (4, "other words stand here alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(-1, 3), (3, 3), (3, 3), (4, 4), (5, 3), (7, 7), (9, 7)]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 7]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
