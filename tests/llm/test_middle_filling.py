import hashlib
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prismark.llm import middle_filling
from prismark.llm.middle_filling import fill_in_middle, output_digests, pack, rearrange, restore, select, store_frames, unpack


@settings(max_examples=400, deadline=None)
@given(st.text("ab<é😀\n", max_size=40), st.integers(0, 40), st.integers(0, 40), st.sampled_from(["psm", "spm"]))
def test_rearranged_texts_come_back(text, one, two, form):
    start, end = sorted((min(one, len(text)), min(two, len(text))))
    whole, middle_filling.FRAME_UNITS = middle_filling.FRAME_UNITS, 7
    try:
        frames = pack([text])
        assert unpack(frames) == text and unpack(select(frames, start, end)) == text[start:end]
        moved = rearrange(frames, form, start, end)
    finally:
        middle_filling.FRAME_UNITS = whole
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    want = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    assert unpack(moved) == want and restore(want, form) == text and moved["ends"][-1:] == [len(want)]


def test_only_cut_frames_are_opened():
    text = "word " * 40_000
    frames = pack([text])
    moved = rearrange(frames, "psm", 30_000, 100_000)
    assert len(frames["data"]) == 13 and len(set(frames["data"]) - set(moved["data"])) <= 2


def test_tables(spark):
    texts = ["", None, "a", "has <S> inside", "é😀" * 30_000, *(f"text number {i}" for i in range(200))]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, "a"])], "doc_id int, text string, form string")
    draws = [F.crc32(F.concat(F.lit(k), F.col("doc_id").cast("string")).cast("binary")) for k in "abcd"]
    got = output_digests(fill_in_middle(store_frames(df), draws)).collect()
    assert len(got) == len(texts) + 1 and {r.form for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = [*texts, "a"][row.doc_id] or ""
        one, two, plain, order = (zlib.crc32(f"{k}{row.doc_id}".encode()) for k in "abcd")
        start, end = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        form = "plain" if not text or "<S>" in text or plain % 100 >= 90 else "spm" if order % 100 < 20 else "psm"
        out = {"plain": text, "psm": f"<P>{text[:start]}<S>{text[end:]}<M>{text[start:end]}",
               "spm": f"<S>{text[end:]}<P>{text[:start]}<M>{text[start:end]}"}[form]
        assert (row.form, row.units, row.prefix_chars, row.middle_chars) == (
            form, len(text), *((None, None) if form == "plain" else (start, end - start)))
        assert (row.output_sha256, row.restored_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (out, text))
    assert fill_in_middle(store_frames(df.limit(0)), draws).count() == 0
