import random

from tunecast.llm import toxicity


def made_up(rng, bad):
    """Made-up words for the test; texts of the bad class carry words of an invented stem."""
    words = ["".join(rng.choice(["ba", "do", "ri", "lu", "mek"]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 150))]
    for _ in range(3 * bad):
        words.insert(rng.randrange(len(words)), "zorgh" + rng.choice(["ba", "do", "ri", "lum", "ent", "ost"]))
    return " ".join(words)


def test_learns_from_labels_and_scores_unseen_texts():
    rng = random.Random(5)
    labels = [k % 3 == 0 for k in range(300)]
    model = toxicity.train([made_up(rng, b) for b in labels], [int(b) for b in labels])
    unseen = [k % 2 == 0 for k in range(200)]
    scores = list(toxicity.Scorer(model).scores(made_up(rng, b) for b in unseen))
    assert sum((s >= 0.5) == b for s, b in zip(scores, unseen)) >= 190
    again = list(toxicity.Scorer(model, most=10).scores(iter(["", None, "?!", "zorghba"]), together=1))
    assert again[:3] == [0, 0, 0] and again[3] > 0.5


def test_every_letter_of_long_words_counts():
    rng = random.Random(5)
    labels = [k % 3 == 0 for k in range(300)]
    model = toxicity.train([made_up(rng, b) for b in labels], [int(b) for b in labels])
    # Made-up compounds with the invented stem after many other letters, and the same without it.
    start = "badorilubadorilu"
    hidden, clean, long = toxicity.Scorer(model).scores([f"{start}zorghlum", f"{start}mekdoril", "badorilu" * 20 + "zorghlum" + "badorilu" * 20])
    assert hidden > 0.5 > clean and long > 0.5
    word = "".join(chr(0x4E00 + k) for k in range(100))
    seen = {w[k:k + 3] for w in toxicity.split_words(word) for k in range(len(w) - 2)}
    assert seen == {word[k:k + 3] for k in range(98)}


def test_one_bad_passage_in_long_texts_is_learnt():
    # Made-up texts of more than a hundred windows; the bad ones carry an invented word once.
    rng = random.Random(3)
    texts = [" ".join(made_up(rng, False) for _ in range(60)).split() for _ in range(60)]
    labels = [k % 2 for k in range(60)]
    for words, bad in zip(texts, labels):
        words[rng.randrange(len(words))] = "zorghlum" if bad else "badori"
    texts = [" ".join(words) for words in texts]
    scores = toxicity.Scorer(toxicity.train(texts, labels)).scores(texts)
    assert [int(s >= 0.5) for s in scores] == labels


def test_gradients_match_differences():
    import numpy as np

    rng = np.random.default_rng(0)
    h, d = toxicity.HIDDEN, toxicity.WIDTH
    shapes = {"attend": (2 * h,), "out": (2 * h,), "bias": (1,)} | {
        k: s for side in "fb" for k, s in ((f"in_{side}", (d, 3 * h)), (f"rec_{side}", (h, 3 * h)), (f"gate_{side}", (3 * h,)))}
    w = {k: rng.normal(0, 0.5, s).astype(np.float32) for k, s in shapes.items()}
    vectors, labels = rng.normal(0, 1, (7, d)).astype(np.float32), np.array([1, 0, 1], np.float32)
    ids = np.array([[0, 1, 2, 3], [4, 5, -1, -1], [6, 6, 1, -1]])

    def loss():
        mask = (ids.T >= 0).astype(np.float32)
        x = vectors[ids.T] * mask[..., None]
        states = np.concatenate([toxicity._run(x @ w["in_f"] + w["gate_f"], w["rec_f"]),
                                 toxicity._run((x @ w["in_b"] + w["gate_b"])[::-1], w["rec_b"])[::-1]], axis=2)
        p = toxicity._sigmoid(toxicity._pool(states, mask, w)[1].astype(np.float64))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = toxicity._step(w, vectors, ids, labels)
    for name, array in {**w, "vectors": vectors}.items():
        flat, g = array.reshape(-1), grads[name].reshape(-1)
        for k in rng.integers(0, len(flat), 5):
            old = flat[k]
            flat[k] = old + 1e-2
            up = loss()
            flat[k] = old - 1e-2
            down = loss()
            flat[k] = old
            assert abs((up - down) / 2e-2 - g[k]) < 2e-3, name


def test_texts_without_words_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "zorghba talk", "x"), (2, None, "x"), (None, "", "x"), (4, "plain talk", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (2, None), (9, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(model, docs["text"])).collect()}
    assert scores[2] == 0 and scores[None] == 0 and 0 <= scores[4] <= 1
    nobody = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.limit(0).select(toxicity.toxicity_score(nobody, docs["text"])).count() == 0
