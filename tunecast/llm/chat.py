"""Quotation linking: conversations in reply order, without the quotes.

Replies in mail style repeat what they answer behind ``>`` marks, one per level. Each quoted
line, at any level, is normalised and hashed, and linked to the latest earlier message of the
conversation in which the line stands unquoted. Of the messages found for the first-level
lines of a reply, the one that holds most of these lines is the one it answers. Lines behind
``>`` that no earlier message holds, such as console input in code, are no quotes and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunecast.session import ensure_checkpoint_dir

# Turns in which a line is looked up at once; a line that is said all the time is spread over many such spans.
SPAN = 256
_MARKS = "^[ \\\\t]*(?:>[ \\\\t]?)*"


def quoted_lines(messages: DataFrame) -> DataFrame:
    """``messages`` with ``lines``: place, quote level, hash and text of each line; a null text has none.

    The hash leaves out case, white space and punctuation, which mail programs change. Lines
    of nothing else have no hash.
    """
    marks = f"regexp_extract(line, '{_MARKS}', 0)"
    letters = "regexp_replace(lower(content), '[^\\\\p{L}\\\\p{N}]+', '')"
    return messages.withColumn("lines", F.expr(f"""
        transform(transform(split(text, '\\n'), (line, at) -> named_struct(
            'at', at, 'line', line, 'level', length({marks}) - length(replace({marks}, '>', '')), 'content', substring(line, length({marks}) * int({marks} LIKE '%>%') + 1))),
        x -> named_struct('at', x.at, 'level', x.level, 'line', x.line, 'hash', nullif(xxhash64({letters.replace('content', 'x.content')}), xxhash64(''))))"""))


def hashed_lines(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, hash of the whole text (``body``), ``at``, quote ``level`` and ``hash`` of each line that can be linked."""
    lines = quoted_lines(messages.select("conv_id", "turn", "text")).select("conv_id", "turn", F.xxhash64("text").alias("body"), F.inline("lines"))
    return lines.where("hash IS NOT NULL AND turn IS NOT NULL AND conv_id IS NOT NULL").drop("line")


def quote_origins(messages: DataFrame) -> DataFrame:
    """``hashed_lines`` with ``origin`` for each quoted line found in an earlier message.

    ``origin`` is the latest earlier turn in which the line stands unquoted.
    """
    said = F.when(F.col("level") == 0, F.col("turn"))
    lines = hashed_lines(messages).select("*", F.expr(f"CAST(floor(turn / {SPAN}) AS BIGINT)").alias("span"), said.alias("said"))
    # What was said last before a span enters it as a line just before its first turn.
    before = F.max("last").over(Window.partitionBy("conv_id", "hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = lines.groupBy("conv_id", "hash", "span").agg(F.max("said").alias("last"), F.max("level").alias("deepest"))
    carried = spans.withColumn("said", before).where("said IS NOT NULL AND deepest > 0").select(
        "conv_id", F.expr(f"span * {SPAN} - 1").alias("turn"), F.lit(0).alias("level"), "hash", "span", "said")
    earlier = Window.partitionBy("conv_id", "hash", "span").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = lines.withColumn("turn", F.col("turn").cast("long")).unionByName(carried, allowMissingColumns=True).withColumn("origin", F.max("said").over(earlier))
    return found.where("level > 0 AND origin IS NOT NULL").select(
        "conv_id", F.col("turn").cast(messages.schema["turn"].dataType), "body", "at", "level", "hash", "origin")


def link_replies(messages: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turn`` and the earlier turn it answers, ``reply_to``, for each reply that quotes one.

    Ties between messages go to the later one. ``origins`` are the ``quote_origins`` of the
    messages, if at hand.
    """
    origins = quote_origins(messages) if origins is None else origins
    quoted = origins.where("level = 1")
    replies = quoted.groupBy("conv_id", "turn").agg(F.collect_set("origin").alias("found"))
    clear = replies.where("size(found) = 1").select("conv_id", "turn", F.expr("found[0]").alias("reply_to"))
    # A line said again later must not draw a reply away from the message that holds its other lines too.
    pairs = replies.where("size(found) > 1").select("conv_id", "turn", F.explode("found").alias("origin"))
    said = hashed_lines(messages).where("level = 0").select("conv_id", F.col("turn").alias("origin"), "hash").distinct()
    times = quoted.groupBy("conv_id", "turn", "hash").agg(F.count("*").alias("times"))
    votes = pairs.join(said, ["conv_id", "origin"]).join(times, ["conv_id", "turn", "hash"]).groupBy("conv_id", "turn", "origin").agg(F.sum("times").alias("n"))
    return clear.unionByName(votes.groupBy("conv_id", "turn").agg(F.max_by("origin", F.struct("n", "origin")).alias("reply_to")))


def reply_order(replies: DataFrame) -> DataFrame:
    """``replies`` with ``thread``, the turn its chain of replies starts from, and ``depth``.

    Each pass doubles how far up the chain a message sees, so n replies in a row need about log n passes.
    """
    ensure_checkpoint_dir(replies.sparkSession)
    seen = replies.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")).checkpoint()
    while True:
        above = seen.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        step = seen.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "next").checkpoint()
        seen = step.drop("next")
        if step.where("next IS NOT NULL").isEmpty():
            return seen


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in its conversation.

    ``thread``, ``depth`` and ``turn`` order a conversation so that each message follows the
    one it answers. A message that answers none starts a thread of its own at depth 0.
    ``quoted_turns`` are the turns that its quotes of any level come from, ``n_quoted_lines``
    counts the lines taken out. Marked lines without letters or digits go with the quotes of
    their message. Null texts stay null.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    origins = quote_origins(messages).checkpoint()
    order = reply_order(link_replies(messages, origins))
    sources = origins.groupBy("conv_id", "turn", "body").agg(
        F.sort_array(F.collect_set("origin")).alias("quoted_turns"), F.collect_list("at").alias("quotes"))
    own = quoted_lines(messages.select("conv_id", "turn", "role", "text")).withColumn("body", F.xxhash64("text")).drop("text")
    # Set operations on places are linear, however many lines a message quotes.
    blank = "transform(filter(lines, x -> x.level > 0 AND x.hash IS NULL), x -> x.at)"
    kept = own.join(order, ["conv_id", "turn"], "left").join(sources, ["conv_id", "turn", "body"], "left").withColumn(
        "kept", F.expr(f"IF(quotes IS NULL, lines.at, array_except(array_except(lines.at, quotes), {blank}))"))
    return kept.select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to", "role",
        F.expr("trim(BOTH ' \\n' FROM array_join(transform(kept, at -> lines[at].line), '\\n'))").alias("text"),
        F.expr("coalesce(size(lines) - size(kept), 0)").alias("n_quoted_lines"),
        F.coalesce("quoted_turns", F.array().cast(sources.schema["quoted_turns"].dataType)).alias("quoted_turns"))
