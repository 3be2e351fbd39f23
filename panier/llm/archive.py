"""A content-addressed archive of web records.

The archive is a folder with two tables. `payloads` holds the bytes of every
distinct payload once, under their SHA-256 digest. `headers` holds each
record's exact WARC header block with that digest. A record's full text is
its header, the payload that the digest names, and the closing line ends, so
a join reconstructs it, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are always kept as responses: a revisit record would be longer.
MIN_REVISIT_BYTES = 100
_URN = "urn:page:"
_CRLF = "\r\n"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value. Line ends in a value
    would break the header and are written percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_CRLF)), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_URN}"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes a WARC record per row of `pages` (page_id, url, html).

    Among equal payloads of at least `min_revisit_bytes`, the record with the
    smallest page_id is the response and the others revisit it. Null html is
    an empty payload, null page_ids come after all others, and a repeated row
    of the smallest page_id is a response too, as it would revisit itself.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first"))
    joined = records.select("page_id", "url", "digest", F.length("payload").alias("bytes")).join(firsts, "digest")
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    header = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(_CRLF),
    )
    joined.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")
    kept = records.select("digest", "payload").dropDuplicates(["digest"])
    kept.write.parquet(f"{path}/payloads")


def _payloads(spark: SparkSession, path: str) -> DataFrame:
    """The payloads, each checked against its digest."""
    sound = F.assert_true(F.sha2("payload", 256) == F.col("digest"), F.lit("a payload does not match its digest"))
    return spark.read.parquet(f"{path}/payloads").where(sound.isNull())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstructs the records at `path`.

    Returns page_id, `header`, `payload` (of a revisit: that of the record it
    refers to), `digest` and `record`, the record's bytes as a WARC file has
    them. A payload that does not match its digest fails the job.
    """
    records = spark.read.parquet(f"{path}/headers").join(_payloads(spark, path), "digest")
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), body, F.lit((_CRLF * 2).encode()))
    return records.select("page_id", "header", "payload", "digest", record.alias("record"))


def header_field(name: str) -> Column:
    """The value of a field in the column `header`; null if it is missing."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def record_summary(records: DataFrame) -> DataFrame:
    """One narrow row per reconstructed record: what its header says and how
    long its payload is."""
    refers_to = F.regexp_extract(F.coalesce(header_field("WARC-Refers-To"), F.lit("")), rf"{_URN}(-?\d+)", 1)
    return records.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )
