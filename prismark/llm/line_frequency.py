"""Quality rules from counts within a text and from lines that many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prismark.llm.words import stored

GAP = r"[ \t-\r]+"
SYMBOLS = "[^#*$%&|<>]+"


def words_in(text: str | Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def lines_in(text: str | Column) -> Column:
    """The lines of a text, cut at line feeds; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_words(words: str, width: int = 3) -> Column:
    """Number of words covered by ``width``-word windows that occur twice or more in the array ``words``.

    Window hashes are sorted with their positions in the low bits, so equal ones
    are neighbours. The time grows as a sort's, also for one very long text.
    """
    n = F.size(words)
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)])),
                     1, F.greatest(F.lit(0), n - width + 1))
    low = F.expr(f"shiftleft(1L, length(bin(size(`{words}`)))) - 1")

    def covered(h: Column) -> Column:
        def at(packed: Column) -> Column:
            return F.get(h, packed.bitwiseAND(low).cast("int"))

        keys = F.array_sort(F.transform(h, lambda x, i: x.bitwiseAND(-1 - low).bitwiseOR(i.cast("long"))))
        twice = _with(keys, lambda s: F.filter(s, lambda x, i: F.coalesce(at(x) == at(F.get(s, i + 1)), F.lit(False)) | (
            (i > 0) & F.coalesce(at(x) == at(F.get(s, F.greatest(i - 1, F.lit(0)))), F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda x: x.bitwiseAND(low)))
        start = F.struct(F.lit(-width).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(width).cast("long"), p - a["last"])).alias("n")), lambda a: a["n"])

    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def line_frequency_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                         min_words: int = 50, repeated_percent: int = 50, line_documents: int = 20,
                         left_percent: int = 50) -> DataFrame:
    """Judge every document by its own counts and by what is left without its host's frequent lines.

    Returns one row per row of ``docs``: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``repeated_percent`` of them repeated), ``frequent_lines`` (numbers from 0
    of the lines to remove) and ``kept``.

    A line, in lower case and without outer white space, is frequent if it
    occurs in more than ``line_documents`` documents of a host, however large the
    host is; documents of equal text count once. A document is rejected if the
    base rules fail or if less than ``left_percent`` of its characters are in
    other lines. Null texts have no words; rows without a host form one host;
    repeated rows are judged alike.
    """
    text = F.col(text_col).cast("string")
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        text.alias("text"), words_in(text).alias("words"),
                        F.filter(lines_in(text), lambda x: x.rlike(r"[^ \t-\r]")).alias("full"),
                        F.transform(lines_in(text), lambda x: F.struct(
                            F.xxhash64(F.lower(F.btrim(x, F.lit(" \t\v\f\r")))).alias("line"),
                            F.length(x).alias("chars"))).alias("lines"))
    counted = stored(split.select(
        F.monotonically_increasing_id().alias("row"), "id", "host", F.xxhash64("text").alias("mark"), "lines",
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words")), "line-counts")

    different = counted.groupBy("host", "mark").agg(F.first("lines").alias("lines"))
    found = different.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = found.groupBy("host", "line").agg(F.count("*").alias("holders")).where(
        F.col("holders") > line_documents).select("host", "line")
    gone = (counted.select("row", "host", F.posexplode("lines").alias("at", "own"))
            .select("row", "host", "at", "own.line", "own.chars").where("chars > 0").join(frequent, ["host", "line"])
            .groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("frequent_lines"), F.sum("chars").alias("gone")))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    depleted = 100 * (chars - F.coalesce("gone", F.lit(0))) < left_percent * chars
    return counted.join(gone, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.coalesce("frequent_lines", F.array().cast("array<int>")).alias("frequent_lines"),
        (~failed & ~depleted).alias("kept"))
