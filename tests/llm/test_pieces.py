import random
from math import inf, log

from tunecast.llm import pieces


def small(marked=()):
    words = ["a", "b", "ab", "aba", "▁", "▁a", "▁ab", "▁▁", "ba", "é", "bé"]
    return pieces.PieceTransducer([(300 + k, p, float(3 * k % 7)) for k, p in enumerate(words)], list(range(256))), words


def least_weight(transducer, words, text):
    """Least weight of any spelling of the whole text, by trying every piece at every place."""
    text = " " + text
    best = [0.0] + [inf] * len(text)
    for at, char in enumerate(text):
        best[at + 1] = min(best[at + 1], best[at] + transducer.byte_weight * len(char.encode()))
        for k, piece in enumerate(words):
            if "▁" not in text[at:at + len(piece)] and text.startswith(piece.replace("▁", " "), at):
                best[at + len(piece)] = min(best[at + len(piece)], best[at] + log(3 * k % 7 + 2))
    return best[-1]


def test_paths_are_shortest_and_decode_to_the_text():
    transducer, words = small()
    rng = random.Random(4)
    texts = ["", " ", "▁", "\n", "x", "😀"] + ["".join(rng.choices("aabb  é\nx▁😀", k=rng.randint(1, 25))) for _ in range(400)]
    for text, ids in zip(texts, pieces.PieceEncoder(transducer, most_bytes=5000).encode(texts, together=30)):
        weight = sum(log(3 * (k - 300) % 7 + 2) if k >= 300 else transducer.byte_weight for k in ids.tolist())
        assert abs(weight - least_weight(transducer, words, text)) < 1e-6, text
        assert transducer.decode(ids) == text


def test_real_vocabulary_and_odd_rows(spark):
    texts = [None, "", "  two  spaces ", "naïve 日本語 😀\r\n\tend ▁ <0x0A> </s>", "word" * 3000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = sorted(pieces.encode_documents(docs, pieces.load_transducer()).collect())
    assert rows[0].ids is None and rows[0].n_pieces is None and rows[0].restored is None
    assert all(r.restored and r.n_pieces == len(r.ids) for r in rows[1:])
