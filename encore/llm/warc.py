"""Write web pages as WARC archives and read archives back in parallel.

Writing: every page becomes one record. Of pages with equal payloads the one
with the largest id is a ``response``; the others are ``revisit`` records that
name it and carry no payload.

Reading: archives are split at the version line that opens a record, so many
tasks read one file. That line may also occur inside a payload. Each piece is
therefore only a candidate: its header says where its successor must start.
Candidates whose successor is the next piece form segments; pointer jumping
from the first segment of each file keeps the segments on the true chain, and
pieces of payloads that were cut apart are put together again.

A null payload is empty. A null id or URL is left out of the record. An archive
that ends early keeps the records before the break, the cut one marked as not
intact. Repeated pages become repeated records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.exact_dedup import copy_groups
from encore.llm.tables import written
from encore.session import new_work_dir
from encore.sources.landing import read_table

VERSION = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 200_000


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four characters."""
    digest = F.sha1(payload)
    out = []
    for at in range(0, 40, 5):
        bits = F.conv(F.substring(digest, at + 1, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write (page_id, url, html) as WARC files below ``path``.

    Pages with payloads shorter than ``min_revisit_bytes`` are never revisits.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = copy_groups(pages.where(F.octet_length("html") >= min_revisit_bytes), "page_id", "html").where("not kept and keep_id is not null")
    revisits = revisits.select(F.col("page_id").alias("id"), F.col("text_sha256").alias("digest"), F.col("keep_id").alias("refers_to")).distinct()
    revisits = written(revisits, "revisits")
    rows = pages.join(revisits, (pages["page_id"] == revisits["id"]) & (F.sha2(pages["html"].cast("binary"), 256) == revisits["digest"]), "left")

    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))

    def name_of(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", name_of("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("html").cast("binary")))), line("WARC-Refers-To", name_of("refers_to")),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", "application/http; msgtype=response"), F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(GAP), block,
    )
    # The line separator supplies the gap that closes each record.
    rows.select(record).write.option("lineSep", GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """Archive content between version lines, with file, block and order."""
    lines = spark.read.option("lineSep", VERSION).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")


def header_field(name: str, pattern: str = "(.*?)") -> Column:
    found = F.regexp_extract("header", rf"(?im)^{name}: *{pattern}\r?$", 1)
    return F.when(found != "", found)


def payload_of(record: Column) -> Column:
    """The bytes after the record's HTTP header, without the closing gap."""
    start = F.octet_length(F.substring_index(record, GAP, 2)) + len(GAP)
    return F.substring(record.cast("binary"), start + 1, F.greatest(F.lit(0), F.octet_length(record) - len(GAP) - start))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every piece with its offset, its length and, read as a record, the offset of its successor."""
    parts = pieces(spark, path).withColumn("header", F.substring_index("value", GAP, 1))
    body = F.octet_length("header") + len(GAP) + header_field("Content-Length", r"(\d{1,15})").cast("long") + len(GAP)
    parts = parts.select(
        "file", "block", "row", (F.octet_length("value") + len(VERSION)).alias("size"), (body + len(VERSION)).alias("claimed"),
        header_field("WARC-Type").alias("record_type"), header_field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        header_field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"), header_field("WARC-Payload-Digest", r"sha1:(\w+)").alias("digest"),
        F.regexp_extract(F.substring_index("value", GAP, 2), r"(?s)\r\n\r\n.*\r\nContent-Length: (\d+)$", 1).alias("http_length"),
        F.octet_length(payload_of(F.col("value"))).alias("payload_bytes"), sha1_base32(payload_of(F.col("value"))).alias("payload_digest"),
    )
    parts = written(parts, "archive-pieces")
    blocks = parts.groupBy("file", "block").agg(F.sum("size").alias("length"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first_row", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("base"))
    own = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inner", F.coalesce(F.sum("size").over(own), F.lit(0))).join(blocks, ["file", "block"])
    # What stands before a file's first version line is not a record; it ends where the first record starts.
    start = F.col("base") + F.col("inner") - len(VERSION)
    return parts.withColumn("start", start).withColumn("row", F.col("row") - F.col("first_row")).withColumn("next", F.col("start") + F.col("claimed"))


def on_chain(found: DataFrame) -> DataFrame:
    """The candidates that a file's first record leads to, by pointer jumping over segments."""
    found = written(found.where("start >= 0"), "candidates")
    broken = found.where("next is null or claimed <> size")
    if broken.isEmpty():
        return found
    heads = broken.select("file", F.col("next").alias("start")).unionByName(broken.select("file", (F.col("start") + F.col("size")).alias("start"))).where("start is not null").distinct()
    order = Window.partitionBy("file").orderBy("start")
    marked = found.join(heads.withColumn("head", F.lit(1)), ["file", "start"], "left")
    marked = written(marked.withColumn("segment", F.coalesce(F.sum("head").over(order), F.lit(0))).drop("head"), "segments")
    segments = marked.groupBy("file", "segment").agg(F.min("start").alias("start"), F.max_by("next", "start").alias("next"))
    jumps = segments.alias("a").join(segments.alias("b"), F.expr("a.file = b.file and a.next = b.start and b.start > a.start"))
    jumps = written(jumps.select("a.file", F.col("a.segment").alias("segment"), F.col("b.segment").alias("to")), "jumps")
    first = segments.groupBy("file").agg(F.min("segment").alias("segment"))
    reached = written(first, "reached")
    while not jumps.isEmpty():
        reached = written(reached.unionByName(reached.join(jumps, ["file", "segment"]).select("file", F.col("to").alias("segment"))).distinct(), "reached")
        further = jumps.alias("a").join(jumps.alias("b"), F.expr("a.file = b.file and a.to = b.segment"))
        jumps = written(further.select("a.file", "a.segment", "b.to"), "jumps")
    return marked.join(reached, ["file", "segment"], "left_semi").drop("segment")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path``.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, intact).
    Length and digest of a response are those of the payload read, those of a
    revisit what its header says; ``intact`` compares both for a response.
    """
    found = candidates(spark, path)
    records = on_chain(found)
    cut = records.where("claimed > size")
    if not cut.isEmpty():
        inside = found.alias("p").join(cut.alias("r"), F.expr("p.file = r.file and p.start >= r.start and p.start < r.next"))
        inside = inside.select("p.file", "p.block", "p.row", "p.start", F.col("r.start").alias("record"), F.col("r.next").alias("end"))
        rows = pieces(spark, path)
        first = rows.groupBy("file", "block").agg(F.min("row").alias("first_row"))
        rows = rows.join(first, ["file", "block"]).withColumn("row", F.col("row") - F.col("first_row"))
        parts = rows.join(written(inside, "cut-records"), ["file", "block", "row"]).groupBy("file", F.col("record").alias("start"))
        whole = parts.agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
        whole = whole.withColumn("value", F.concat_ws(VERSION, F.transform("parts", lambda x: x["value"])))
        whole = whole.select("file", "start", F.octet_length(payload_of(F.col("value"))).alias("whole_bytes"), sha1_base32(payload_of(F.col("value"))).alias("whole_digest"))
        records = records.join(whole, ["file", "start"], "left")
        records = records.withColumn("payload_bytes", F.coalesce("whole_bytes", "payload_bytes")).withColumn("payload_digest", F.coalesce("whole_digest", "payload_digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id", F.when(revisit, F.col("http_length").try_cast("long")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to",
        (revisit | (F.col("digest") == F.col("payload_digest"))).alias("intact"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
