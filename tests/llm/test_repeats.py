import random

import numpy as np

from tunecast.llm import repeats


def plain(docs):
    """Removed and remaining bytes by looking up every passage."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            passage = data[at:at + 100]
            if passage in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(passage)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_removal_matches_lookup_of_every_passage(spark):
    rng = random.Random(9)
    write = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [write(n) for n in (90, 99, 100, 101, 150, 400)] + ["ab" * 120, "z" * 250]
    docs = [(k, "".join(rng.choice([write(rng.randint(0, 200)), rng.choice(shared)]) for _ in range(rng.randint(0, 6)))) for k in range(80)]
    docs += [(90 + k, docs[k][1]) for k in range(0, 60, 5)] + [(200, None), (201, "short"), (202, "short"), (-5, shared[5])]
    rng.shuffle(docs)
    df = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df, batch_bytes=700).collect()}
    assert found == plain(docs)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "x" * 300), (1, "y" * 20), (1, "y" * 20)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(df).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_id_with_several_texts(spark):
    first, second, other = ("".join(random.Random(k).choices("abcdef", k=150)) for k in range(3))
    df = spark.createDataFrame([(1, first), (1, second), (1, second), (2, second), (3, other)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(df).collect())
    assert found == [(1, 0), (1, 0), (1, 0), (2, 150), (3, 0)]


def test_names_are_sent_in_less_than_eight_bytes_a_place():
    data = np.random.default_rng(1).integers(97, 123, 1_000_000, dtype=np.uint8).tobytes()
    sent = repeats.name_places(iter([(1, data, np.array([[0, 900_000]]))]), repeats.LENGTH, repeats._inside, 5, False, 2_000_000)
    assert sum(len(places) for part in sent for places in part["places"]) < 8 * 900_000
