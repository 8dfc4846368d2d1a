import random
import re

from tunecast.llm import secrets

# All credentials below are made up for the tests.
KEY = "AKIA" + "Z" * 14
HEX = "0123456789abcdef"


def kinds(text):
    return [(text[s:e], k) for s, e, k in secrets.find_spans(text)]


def test_strong_forms_are_found_alone():
    assert kinds(None) == kinds("") == []
    assert kinds(f"x {KEY} y") == [(KEY, "access")]
    assert kinds(f"x {KEY[:-1]} y") == []
    assert kinds("é😀 API_key = 'abcdefghijkl'") == [("API_key = 'abcdefghijkl", "assign")]
    assert kinds("token: short") == []
    assert kinds("secret=token=abc token:abcdefghijkl") == [("token:abcdefghijkl", "assign")]
    assert kinds(f"password={HEX}") == [(f"password={HEX}", "assign"), (HEX, "hex")]


def test_failing_match_consumes_its_text():
    assert kinds("password=token: abcdefghijklmnop") == []


def test_weak_parts_need_complementary_parts():
    login, word, address = "user=maria", "Xk29fjQp02mZt81LwqRb7", "postgres://db.example/x"
    assert kinds(f"see {address} and {word}") == kinds(f"{login} at {address}") == []
    assert kinds(f"{login} {word}") == [(login, "identifier"), (word, "secret")]
    assert [k for _, k in kinds(f"{login} {word} {address}")] == ["identifier", "secret", "endpoint"]
    assert kinds(f"{login}\n \n{word}") == []
    assert kinds(login + " " + "a " * 150 + word) == []
    assert kinds(f"{KEY} {word}") == [(KEY, "access"), (word, "secret")]


def test_linking_matches_comparison_of_all_pairs():
    rng = random.Random(2)
    parts = ["user=ann", "login: bob", "Xk29fjQp02mZt81LwqRb7", "pwd=hunter22", "redis://h:1", KEY, HEX, "\n\n", "word " * 20, "word " * 45, f"password={HEX}." + "x.Y-" * 60]
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=12))
        strong = secrets.strong_spans(text)
        every = strong + [(*m.span(), m.lastgroup) for m in secrets._WEAK.finditer(text) if not any(s < m.end() and m.start() < e for s, e, _ in strong)]
        role = lambda k: secrets.ROLES.get(k, k)

        def close(a, b):
            low, high = min(a[1], b[1]), max(a[0], b[0])
            return high - low < secrets.REACH and not re.search(r"\n[ \t\r]*\n", text[low:high])

        want = {a for a in every if a in strong or all(any(role(b[2]) == need and close(a, b) for b in every) for need in secrets.NEEDS[a[2]])}
        assert set(secrets.find_spans(text)) == want


def test_secret_enclosing_a_hexadecimal_part_still_links():
    long = f"password={HEX}." + "aB-." * 60
    assert ("user=maria", "identifier") in kinds(f"{long} user=maria")


def test_strong_forms_match_a_plain_search_with_their_patterns():
    rng = random.Random(4)
    parts = ["password", "Secret", "API_key", "apikey", "TOKEN", "=", " : ", '"', "'", " ", "\n", "é", "short", "abcdefghijkl", "A/b+c_d.e=f-g", KEY, KEY[:-1], HEX, HEX[1:], "F"]
    patterns = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                           r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12), "access": ("(AKIA[A-Z0-9]+)", 1, 18), "hex": ("([0-9a-f]+)", 1, 16)}
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=14))
        want = {(*m.span(), kind) for kind, (pattern, group, least) in patterns.items() for m in re.finditer(pattern, text) if len(m[group]) >= least}
        assert set(secrets.strong_spans(text)) == want


def test_masking_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, f"a {KEY} b password={HEX}"), (None, None), (3, "")], "doc_id long, text string")
    assert [r[0] for r in docs.select(secrets.mask_secrets(docs["text"])).collect()] == ["a [SECRET] b [SECRET]", None, ""]
    assert [r[0] for r in docs.select(secrets.secret_spans(docs["text"])).collect()] == [["access:2:20", "assign:23:48", "hex:32:48"], [], []]
