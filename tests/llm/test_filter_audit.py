from itertools import permutations

from tunecast.llm import filter_audit


def plain_audit(docs, labels):
    """Apply every order of the filters to every document, one after another."""
    fails = {}
    for k, (doc_id, text, source) in enumerate(docs):
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        fails[k] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in docs)}
    parts = {s or "" for _, _, s in docs}
    rows = {}
    for part in parts:
        own = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                out = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                lost = [sum(any(d == docs[k][0] and row[i] == 1 for d, *row in labels) for k in out) for i in (0, 1)]
                rows[part, order, step] = [len(left), len(out), sum(fails[k][f] for k in own) - len(out),
                                           sum([g for g in "ABCDE" if fails[k][g]] == [f] for k in own), *lost]
        for f in "ABCDE":
            mine = [(part, o, o.index(f) + 1) for o in map("".join, permutations("ABCDE"))]
            total = sum(rows[key][1] for key in mine)
            for key in mine:
                rows[key].append(total)
    return {key: tuple(row) for key, row in rows.items()}


def test_every_order_matches_plain_filtering(spark):
    plain = " ".join(f"w{i}" for i in range(220))
    texts = [plain, plain + " #", "a b", "", None, plain.upper(), "x " * 300, plain, "A$ " * 250, plain + "\nw1\tw2"]
    docs = [(i % 17, texts[(3 * i) % len(texts)], ("s1", "s2", None, "")[i % 4]) for i in range(40)]
    docs += [(None, plain, "s1"), (50, plain, "s3"), (50, plain, "s3")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 17, 2)] + [(2, 1, None), (None, 1, 1)]
    got = filter_audit.audit_orders(filter_audit.failure_masks(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, mask int"),
        spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, quality int, toxic int, part string")))
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in got.collect()}
    assert got == plain_audit(docs, labels)


def test_intervals_cover_each_order_once():
    for mask in range(1, 16):
        hit = [0] * 24
        for step, start, stop in filter_audit.removal_intervals(mask, 4):
            for rank in range(start, stop):
                hit[rank] += 1
                order = list(permutations(range(4)))[rank]
                assert [mask >> k & 1 for k in order[:step]] == [0] * (step - 1) + [1]
        assert hit == [1] * 24


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_masks(docs, labels)).count() == 0


def test_long_texts_are_read_to_the_end():
    text = "word " * 700_000
    assert filter_audit.text_mask(text) == 2
    assert filter_audit.text_mask(text + "|") == 10
