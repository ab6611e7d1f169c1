"""Linking replies to what they quote. All messages are made up for the test."""

from apura.llm import quotes


def test_nested_quotes_become_one_conversation(spark):
    rows = [
        (1, 10, "user", "How do I sort\r\na table?"),
        (2, 20, "assistant", "> how do I  SORT\n> a table\n\nUse ORDER BY."),
        (3, 30, "user", ">> How do I sort\n>> a table?\n> Use ORDER BY.\nThanks!"),
        (4, 15, "user", "Other matter"),
        (5, 40, "assistant", "> never written\nHello"),
        (6, 50, "user", "> Other matter\n> > How do I sort\n> > a table?\nyes"),
        (7, 60, None, None),
        (8, 5, "user", "> Thanks!\ntoo early"),
        (None, 1, "user", "lost"),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "message_id long, sent long, role string, text string, place int")
    got = {r.message_id: r for r in quotes.link_replies(table).collect()}
    assert set(got) == set(range(1, 9))
    assert {i: r.answers for i, r in got.items() if r.answers} == {2: 1, 3: 2, 6: 4}
    assert [(got[i].conversation, got[i].place) for i in (1, 2, 3)] == [(1, 1), (1, 2), (1, 3)]
    assert got[3].text == "Thanks!" and got[2].text == "Use ORDER BY." and got[7].text == "" and got[6].conversation == 4
    assert quotes.link_replies(table.limit(0)).count() == 0


def test_texts_that_conversations_share_do_not_join_them(spark):
    # Made-up conversations that run at the same time and share most of their words.
    rows, want = [], {}
    for c in range(40):
        turns = [f"Question {c}", "Here you are.", "Thanks!", "You're welcome."]
        for t, text in enumerate(turns):
            quotes_before = [f"{'>' * (t - i)} {turns[i]}" for i in range(t)]
            rows.append((100 * c + t, 1000 * t + c, "user", "\n".join([*quotes_before, text] if c % 2 else [text, *quotes_before[::-1]])))
            want[100 * c + t] = (100 * c, t + 1, 100 * c + t - 1 if t else None)
    # Greetings that only their time tells apart.
    for c in range(40):
        rows += [(9000 + 2 * c, 9000 + 2 * c, "user", "Hello"), (9001 + 2 * c, 9001 + 2 * c, "user", "> Hello\nHi")]
        want |= {9000 + 2 * c: (9000 + 2 * c, 1, None), 9001 + 2 * c: (9000 + 2 * c, 2, 9000 + 2 * c)}
    table = spark.createDataFrame(rows, "message_id long, sent long, role string, text string")
    got = {r.message_id: (r.conversation, r.place, r.answers) for r in quotes.link_replies(table).collect()}
    assert got == want
