"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256; the exact header block of
every record is stored beside them, and whole records are put together again
by a join on the digest. The first record of a repeated payload is its
response; later ones are revisits that refer to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL = 100
LINE = "\r\n"
# What a revisit record says about its payload, as the format names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", small: int = SMALL,
    captured: dt.datetime | None = None,
) -> None:
    """Write one record per page to ``path``/records and ``path``/payloads.

    A null page is an empty payload, a null address an empty header value.
    Payloads of fewer than ``small`` bytes are always responses. Two different
    payloads with one digest stop the job instead of losing one of them. Line
    breaks inside an address are percent-encoded. ``captured`` is when the pages
    were fetched, by default now.
    """
    date = (captured or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    check = F.xxhash64("payload")
    stored = rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"))
    clash = F.raise_error(F.concat(F.lit("different payloads share the digest "), F.col("digest")))
    stored.select(
        "digest", F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(clash.cast("binary")).alias("payload")
    ).write.option("compression", "zstd").parquet(f"{path}/payloads")

    size = F.octet_length("payload").alias("size")
    heads = rows.select("page_id", "url", "digest", size)
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("first"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = (F.col("size") >= small) & (F.col("page_id") > F.col("first"))
    header = F.concat(
        F.lit("WARC/1.1" + LINE + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(LINE + "WARC-Record-ID: "), F.coalesce(_urn(F.col("page_id")), F.lit("<urn:page:>")),
        F.lit(LINE + "WARC-Date: " + date + LINE + "WARC-Target-URI: "), url,
        F.lit(LINE + "WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Profile: {SAME_PAYLOAD}{LINE}WARC-Refers-To: "), _urn(F.col("first")))).otherwise(""),
        F.lit(LINE + "Content-Length: "), F.col("size").cast("string"), F.lit(LINE + LINE),
    )
    heads.join(firsts, "digest").select("page_id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, header, payload, record): every record's exact bytes. A revisit
    gets the payload of the response that it refers to."""
    records = spark.read.parquet(f"{path}/records").join(spark.read.parquet(f"{path}/payloads"), "digest")
    end = F.encode(F.lit(LINE + LINE), "UTF-8")
    return records.select(
        "page_id", "header", "payload", F.concat(F.encode("header", "UTF-8"), F.col("payload"), end).alias("record")
    )


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to), read
    from every whole record: its header and what lies between that and its end."""
    records = read_records(spark, path).select("page_id", "record")
    end = LINE + LINE
    found = records.withColumn("header", F.substring_index(F.col("record").cast("string"), end, 1))
    begin = F.octet_length("header") + len(end)
    payload = F.substring("record", begin + 1, F.octet_length("record") - begin - len(end))
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    refers = F.regexp_extract(field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return found.select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), F.when(refers != "", refers).cast("long").alias("refers_to"),
    )
