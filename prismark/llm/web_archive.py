"""Web pages in WARC files: equal pages stored once, and files of any size read in blocks.

A file is a chain of records: each states its length, and so where the next begins. Tasks read blocks of a file at once
and note every place that looks like the start of a record, with its successor. A page may hold such a place too, so
only those that the chain reaches from the start of the file are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prismark.llm.words import stored

VERSION = "WARC/1.1"
LINE, GAP = "\r\n", "\r\n\r\n"
MAGIC = LINE + VERSION + LINE
HTTP = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five bytes at a time become eight digits."""
    hexed = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for each page to WARC files in the folder ``path``.

    Of pages with equal text of at least ``least_bytes`` bytes, those with the
    largest id are stored as a response; the others, and those without an id,
    refer to it. Null texts are empty. Line ends in a URL are percent-encoded; a
    null URL or id leaves its header out.
    """
    html = F.coalesce(html_col, F.lit(""))
    known = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html")).withColumns(
        {"digest": payload_digest(F.col("html")), "size": F.octet_length("html")})
    last = known.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    # A table of known size: Spark sends it to all tasks only while it is small.
    last = stored(last.where("n > 1 and last is not null").select("digest", "last"), "repeated-payloads")
    typed = known.join(last, "digest", "left")
    again = F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last"))
    http = F.concat(F.lit(LINE.join(HTTP) + LINE + "Content-Length: "), F.col("size").cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    headers = {"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": uri(F.col("id")),
               "WARC-Date": F.lit(date), "WARC-Target-URI": url, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
               "WARC-Profile": F.when(again, SAME_PAYLOAD), "WARC-Refers-To": F.when(again, uri(F.col("last"))),
               "Content-Type": F.lit("application/http;msgtype=response"), "Content-Length": F.octet_length("block").cast("string")}
    lines = [F.concat(F.lit(name + ": "), value) for name, value in headers.items()]
    record = F.concat_ws(LINE, F.lit(VERSION), *lines, F.concat(F.lit(LINE), "block"))
    typed.withColumn("block", block).select(record.alias("value")).write.option("lineSep", GAP).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the files in a folder: ``id, url, record_type, refers_to, payload, payload_bytes, payload_digest, intact``.

    Size and digest are measured on the payload of a response and taken from
    the headers of a revisit, whose payload is null. ``intact`` says whether a
    response's digest is the one in its header. A file whose chain breaks
    gives the records before the break.
    """
    chunks = stored(spark.read.option("lineSep", MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("chunk"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), "value"), "archive-chunks", compression="zstd")
    links = stored(_links(chunks), "archive-links")
    odd = stored(_not_whole(links, follow(links)), "archive-parts")
    pieces = F.array_sort(F.collect_list(F.struct("offset", "value")))
    joined = chunks.join(odd.where("owner is not null").select("chunk", "owner", "offset"), "chunk").groupBy("file", "owner").agg(
        F.concat_ws(MAGIC, F.transform(pieces, lambda p: p["value"])).alias("value"))
    return _parsed(chunks.join(odd, "chunk", "left_anti").select("value").union(joined.select("value")))


def _header(text: Column | str, name: str) -> Column:
    """The value of a header, null if it is absent."""
    return F.nullif(F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _links(chunks: DataFrame) -> DataFrame:
    """Each chunk with its ``offset`` and ``size``, the ``start`` of the record that it may begin, and where the ``next`` would.

    A task knows lengths only; places in the file are the sums of those before.
    """
    head = F.substring_index("value", GAP, 1)
    length = F.when(F.contains("value", F.lit(GAP)), _header(head, "Content-Length").try_cast("long"))
    sized = chunks.select("chunk", "file", "block", F.octet_length("value").cast("long").alias("size"),
                          (F.octet_length(head) + length + 2 * len(GAP)).alias("reach"))
    taken = F.col("size") + len(MAGIC)
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sized.groupBy("file", "block").agg(F.sum(taken).alias("total")).select(
        "file", "block", F.coalesce(F.sum("total").over(before("file", "block")), F.lit(0)).alias("base"))
    placed = sized.withColumn("inside", F.coalesce(F.sum(taken).over(before("file", "block", "chunk")), F.lit(0))).join(
        blocks, ["file", "block"]).withColumn("offset", F.col("base") + F.col("inside"))
    # The line end before a record is part of the mark at which chunks are cut; a file begins without one.
    start = F.greatest(F.col("offset") - len(MAGIC) + len(LINE), F.lit(0))
    return placed.select("chunk", "file", "offset", "size", start.alias("start"), (F.col("offset") + F.col("reach")).alias("next"))


def follow(links: DataFrame) -> DataFrame:
    """The ``file`` and ``start`` of records that the chain reaches from the start of each file.

    Every round doubles the length of all jumps, so the rounds grow with the logarithm of a file's records.
    """
    reached = links.where("start = 0").select("file", "start")
    jumps = links.where("next is not null").select("file", "start", "next")
    while not jumps.isEmpty():
        reached = stored(reached.union(reached.join(jumps, ["file", "start"]).select("file", "next")), "reached-records")
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "record-jumps")
    return reached


def _not_whole(links: DataFrame, reached: DataFrame) -> DataFrame:
    """Chunks that aren't just one record, with the ``owner`` whose text they continue or begin; null if there is none."""
    own = links.join(reached.withColumn("real", F.lit(True)), ["file", "start"], "left")
    sofar = Window.partitionBy("file").orderBy("start")
    record = F.last(F.when(F.col("real"), F.struct("start", "next")), ignorenulls=True).over(sofar)
    found = own.withColumn("record", record)
    whole = F.col("real") & (F.col("next") <= F.col("offset") + F.col("size") + len(LINE))
    inside = (F.col("start") == F.col("record.start")) | (F.col("start") < F.col("record.next"))
    return found.where(~F.coalesce(whole, F.lit(False))).select("chunk", "offset", F.when(inside, F.col("record.start")).alias("owner"))


def _parsed(records: DataFrame) -> DataFrame:
    """Headers and payload of whole records."""
    after = lambda data, head: F.substring(data, F.octet_length(head) + len(GAP) + 1, F.lit(2 ** 31 - 1))
    split = records.withColumn("head", F.substring_index("value", GAP, 1))
    length = _header("head", "Content-Length").cast("int")
    split = split.withColumn("body", F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(GAP) + 1, length))
    split = split.withColumn("http", F.substring_index(F.col("body").cast("string"), GAP, 1))
    kind = _header("head", "WARC-Type")
    payload = F.when(kind != "revisit", after(F.col("body"), F.col("http")))
    name = lambda header: F.regexp_extract(_header("head", header), "^<urn:page:(.*)>$", 1)
    told = F.regexp_replace(_header("head", "WARC-Payload-Digest"), "^sha1:", "")
    read = split.select(name("WARC-Record-ID").alias("id"), _header("head", "WARC-Target-URI").alias("url"), kind.alias("record_type"),
                        name("WARC-Refers-To").alias("refers_to"), payload.alias("payload"), told.alias("told"),
                        _header("http", "Content-Length").cast("long").alias("length"))
    measured = read.withColumn("measured", payload_digest(F.col("payload")))
    return measured.select("id", "url", "record_type", "refers_to", F.col("payload").cast("string").alias("payload"),
                           F.coalesce(F.octet_length("payload").cast("long"), "length").alias("payload_bytes"),
                           F.coalesce("measured", "told").alias("payload_digest"), (F.col("measured") == F.col("told")).alias("intact"))
