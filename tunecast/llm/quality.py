"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text. The ledger keeps the measurements and one bit per
failed rule; a policy is a named set of rules, applied by masking the bits, so policies can
be changed or compared without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
# Rule name and the condition on the measurements under which a text fails; bits follow this order.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 5 * word_chars",
    "word_length": "word_chars > 25 * n_words",
}
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "full-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy applies."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each text; a null text counts as empty.

    Three-word windows are sorted by hash with their positions, so equal windows become
    neighbours and the words they cover are summed in one pass.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.expr("filter(split(coalesce(text, ''), '[ \\\\t-\\\\r]+'), w -> w <> '')").alias("words"),
        F.expr("filter(split(coalesce(text, ''), '\\n'), l -> l RLIKE '[^ \\\\t-\\\\r]')").alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"))
    rest = ["doc_id", "word_chars", "n_symbols", "n_capitals"]
    hashed = split.selectExpr(
        *rest, "CAST(size(words) AS BIGINT) AS n_words", "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines", "transform(words, w -> xxhash64(w)) AS hashes")
    rest += ["n_words", "n_lines", "n_dup_lines"]
    windows = hashed.selectExpr(*rest, """
        CASE WHEN n_words < 3 THEN array() ELSE sort_array(transform(sequence(0, CAST(n_words AS INT) - 3),
            i -> named_struct('hash', xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]), 'at', i))) END AS windows""")
    repeated = windows.selectExpr(*rest, """
        sort_array(transform(filter(windows, (w, k) -> coalesce(get(windows, k - 1).hash = w.hash, false)
            OR coalesce(get(windows, k + 1).hash = w.hash, false)), w -> w.at)) AS places""")
    return repeated.selectExpr(*rest, """
        aggregate(places, named_struct('words', 0L, 'last', -3),
            (sum, at) -> named_struct('words', sum.words + least(3, at - sum.last), 'last', at), sum -> sum.words) AS n_repeat_words""")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of each text and ``failed``, the bits of the rules it fails."""
    bits = " + ".join(f"IF({condition}, {1 << k}L, 0L)" for k, condition in enumerate(RULES.values()))
    return measure_texts(docs).withColumn("failed", F.expr(bits))


def passes(policy: str) -> F.Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by its masked bits, which leaves a few rows at most.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("failed")).count()
    rules = ", ".join(f"named_struct('rule', '{rule}', 'bit', {1 << k}L)" for k, rule in enumerate(RULES) if rule in POLICIES[policy])
    each = counts.select("failed", "count", F.expr(f"inline(array({rules}))"))
    return each.groupBy("rule").agg(F.expr("sum(IF(failed & bit <> 0, count, 0))").alias("n_failed"),
                                    F.expr("sum(IF(failed = bit, count, 0))").alias("n_only"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, base verdict and full verdict of every document."""
    ledger = rule_ledger(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("full-1").alias("kept"), "failed")
