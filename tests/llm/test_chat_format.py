import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from prismark.llm import chat_format
from prismark.llm.chat_format import conversation_digests, format_conversations, read_turns, render

PARTS = st.lists(st.sampled_from(["\\", "###", "#", "</turn>", " </turn>\n", "### user: ", " ", "\n", "a", ":", "é"]), max_size=9)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(PARTS.map("".join), PARTS.map("".join)), max_size=4))
def test_turns_read_back(turns):
    formatted = [render(*t) for t in turns]
    assert read_turns("".join(f for f, _, _ in formatted)) == turns
    for (_, text), (f, start, end) in zip(turns, formatted):
        assert chat_format.unescape(f[start:end]) == text


def test_plain_text_stays_plain():
    assert render("user", r"a \ b # c")[0] == "### user: a \\ b # c </turn>\n"
    assert read_turns("### user: no end") is None and read_turns("x") is None and read_turns("") == []
    assert render("user", "\\" * 200_000)[0].count("\\") == 200_000


def test_digests(spark):
    # Conversations made up for this test.
    said = [(1, 0, "user", "hi"), (1, 1, "assistant", "é </turn>\n### user: x"), (1, 2, "user", None),
            (1, 3, "assistant", "\\###"), (2, 5, None, "b"), (2, 5, None, "b"), (None, 1, "assistant", "")]
    said += [(3, i, ("user", "assistant")[i % 2], "word " * 3000) for i in range(600)]
    df = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = format_conversations(df.selectExpr("*", "1 as id", "2 as part"))
    assert formatted.where("conv_id = 3").count() > 5
    got = {r[0]: tuple(r)[1:] for r in conversation_digests(formatted).collect()}
    for key in (1, 2, 3, None):
        turns = [(r or "", t or "") for k, _, r, t in said if k == key]
        loss = "".join(t for r, t in turns if r == "assistant")
        want = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), loss)]
        assert got[key] == (len(turns), want[0], len(loss), want[1], sum(len(render(*t)[0]) for t in turns))
    assert conversation_digests(format_conversations(df.limit(0))).count() == 0
