from tunecast.llm import chat


def test_replies_are_linked_and_ordered(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "a", "Shall we meet?\nAt noon, maybe."), (1, 1, "b", "Where is the key?"), (1, 2, "b", "> Shall we MEET\n>At noon,  maybe\nYes, noon."),
        (1, 3, "a", "> > Shall we meet?\n> Yes, noon.\n\nGood > fine."), (1, 4, "c", ">> Shall we meet?\nno link at this level"), (1, 5, "c", "> said elsewhere\nhm"),
        (2, 0, "a", None), (2, 1, "a", ""), (2, None, "a", "> Shall we meet?"), (2, 3, "a", "> later\nx"), (2, 4, "a", "later"), (1, 1, "b", "Where is the key?"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = [(r.conv_id, r.turn, r.thread, r.depth, r.reply_to, r.text, r.n_quoted_lines) for r in chat.unquoted_conversations(messages).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, 0, 0, None, "Shall we meet?\nAt noon, maybe.", 0), (1, 1, 1, 0, None, "Where is the key?", 0), (1, 1, 1, 0, None, "Where is the key?", 0),
        (1, 2, 0, 1, 0, "Yes, noon.", 2), (1, 3, 0, 2, 2, "Good > fine.", 2), (1, 4, 4, 0, None, "no link at this level", 1), (1, 5, 5, 0, None, "> said elsewhere\nhm", 0),
        (2, 0, 0, 0, None, None, 0), (2, 1, 1, 0, None, "", 0), (2, None, None, 0, None, "> Shall we meet?", 0), (2, 3, 3, 0, None, "> later\nx", 0), (2, 4, 4, 0, None, "later", 0)], key=str)


def test_long_chain_of_replies(spark):
    rows = [(1, k, f"> line {k - 1}\nline {k}") for k in range(40)]
    replies = chat.link_replies(spark.createDataFrame(rows, "conv_id long, turn int, text string"))
    assert sorted((r.turn, r.thread, r.depth) for r in chat.reply_order(replies).collect()) == [(k, 0, k) for k in range(1, 40)]


def test_repeated_lines_are_linked_to_the_latest_message_before(spark):
    # Made-up chat turns.
    said = {1: "Yes.", 3: "Shall we go?\nNo.", 7: "Yes.", 8: "> Yes.\nGood.", 9: "No.", 10: "> Shall we go?\n> No.\nWhy?", 11: "> > Shall we go?\n> Why?\nRain.",
            12: ">> Yes.", 900: "> Yes.\nStill?", 901: "Yes.", 2000: "> Yes.\n> Rain."}
    rows = [(1, turn, "a", text) for turn, text in said.items()] + [(None, 1, "a", "Yes."), (None, 2, "a", "> Yes.")]
    found = chat.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).where("conv_id = 1").collect()
    assert {r.turn: (r.reply_to, r.quoted_turns) for r in found if r.n_quoted_lines} == {
        8: (7, [7]), 10: (3, [3, 9]), 11: (10, [3, 10]), 12: (None, [7]), 900: (7, [7]), 2000: (901, [11, 901])}


def test_marked_lines_that_quote_nothing_stay(spark):
    # Made-up chat turns.
    rows = [(1, 0, "a", "How do I add?\n\nThanks"), (1, 1, "b", "> How do I add?\n>\n> Thanks\nLike this:\n>>> 1 + 1\n2"), (1, 1, "b", ">>> x = 1\n>\nThat is all."), (1, 2, "a", ">\n> ok")]
    found = chat.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.turn, r.text, r.n_quoted_lines) for r in found) == [
        (0, "How do I add?\n\nThanks", 0), (1, ">>> x = 1\n>\nThat is all.", 0), (1, "Like this:\n>>> 1 + 1\n2", 3), (2, ">\n> ok", 0)]


def test_long_reply_to_many_messages(spark):
    # Made-up chat turns: one reply quotes 3,000 messages of one line and a later one of 3,000 lines.
    said = [f"line {k}" for k in range(3000)]
    rows = [(1, k, line) for k, line in enumerate(said)] + [(1, 3000, "\n".join(f"more {k}" for k in range(3000)))]
    rows += [(1, 3001, "\n".join([f"> {line}" for line in said] + [f"> more {k}" for k in range(3000)] + ["All good."]))]
    messages = spark.createDataFrame([(c, t, "a", x) for c, t, x in rows], "conv_id long, turn int, role string, text string")
    [last] = chat.unquoted_conversations(messages).where("turn = 3001").collect()
    assert (last.reply_to, last.text, last.n_quoted_lines, len(last.quoted_turns)) == (3000, "All good.", 6000, 3001)
