"""Content-addressed WARC archive: payload bytes once, record headers apart, records rebuilt by joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``data``: 32 letters, no padding."""

    def letters(digest: Column) -> Column:
        def letter(i: Column) -> Column:
            # Five hex digits hold four letters of five bits.
            twenty = F.conv(F.substring(digest, (F.floor(i / 4) * 5 + 1).cast("int"), F.lit(5)), 16, 10).cast("int")
            shift = F.element_at(F.array(F.lit(32768), F.lit(1024), F.lit(32), F.lit(1)), (i % 4 + 1).cast("int"))
            return F.substring(F.lit(BASE32), (F.floor(twenty / shift) % 32 + 1).cast("int"), F.lit(1))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")

    # As the element of an array, the digest is computed once and not for every letter.
    return F.element_at(F.transform(F.array(F.sha1(data)), letters), 1)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, id_column: str = "page_id",
                  url_column: str = "url", body_column: str = "html", date_column: str | None = None) -> None:
    """Archive one WARC record per page below ``path``.

    ``path/payloads`` holds each distinct payload once under its SHA-256.  ``path/records`` holds
    every record's exact header block.  Of pages with equal payloads of at least ``min_bytes``
    bytes, the one with the smallest id becomes a ``response`` and the others ``revisit`` records
    that refer to it; smaller payloads are always responses.  A null body is an empty payload, a
    null url an empty target; null ids count as the largest.  Repeated rows of the smallest id
    are responses too.  ``date_column`` holds the time of capture; without one, or where it is null,
    a record is dated to the time of writing.  Record ids are UUIDs made from the page id, the
    payload and, for repeated rows, their number, so no two records share one.
    """
    spark = pages.sparkSession
    body = F.coalesce(pages[body_column], F.lit("")).cast("binary")
    rows = pages.select(pages[id_column].alias("page_id"), F.coalesce(pages[url_column], F.lit("")).alias("url"),
                        F.coalesce(pages[date_column] if date_column else F.lit(None), F.current_timestamp()).alias("date"),
                        body.alias("payload"), F.sha2(body, 256).alias("digest"))
    # The owner of a payload comes from small rows; payload bytes are then shuffled once, by page, so
    # a payload that very many pages share does not meet in one task.
    page = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id")
    owners = rows.groupBy("digest").agg(F.min(page).alias("page"))
    owned = rows.select("digest", page.alias("page"), "payload").join(owners, ["digest", "page"])
    owned.dropDuplicates(["digest", "page"]).select("digest", F.col("page.page_id").alias("owner"), "payload") \
        .write.parquet(f"{path}/payloads")

    addressed = spark.read.parquet(f"{path}/payloads").select(
        "digest", "owner", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    repeats = Window.partitionBy("page_id", "digest").orderBy("url", "date")
    numbered = rows.select("page_id", "url", "date", "digest", F.row_number().over(repeats).alias("number"))
    records = numbered.join(addressed, "digest")
    is_revisit = (F.col("bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    kind = F.when(is_revisit, "revisit").otherwise("response")
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(end + end))
    block_bytes = F.length(http) + F.when(is_revisit, 0).otherwise(F.col("bytes"))

    def urn(page: Column, number: Column) -> Column:
        name = F.concat_ws("/", F.coalesce(page.cast("string"), F.lit("")), "digest", number)
        return F.regexp_replace(F.sha1(name.cast("binary")), "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "<urn:uuid:$1-$2-5$3-a$4-$5>")

    date = F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), kind, F.lit(f"{end}WARC-Record-ID: "), urn(F.col("page_id"), F.col("number")),
        F.lit(f"{end}WARC-Date: "), date,
        F.lit(f"{end}WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A"),
        F.lit(f"{end}WARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(is_revisit, F.concat(
            F.lit(f"{end}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{end}WARC-Refers-To: "), urn(F.col("owner"), F.lit(1)))).otherwise(""),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "),
        block_bytes.cast("string"), F.lit(end + end), http)
    records.select("page_id", "digest", kind.alias("record_type"),
                   F.when(is_revisit, F.col("owner")).alias("refers_to"),
                   header.cast("binary").alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive with its full payload, joined back by digest.

    Fails if a stored payload does not have the digest it is filed under.  ``record`` holds the
    record as it would stand in a WARC file: header block, payload unless it is a revisit, and
    the closing blank lines.  The payload and digest of a response are taken from its record.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))).cast("string")
    checked = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(wrong).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "payload")
    stored_bytes = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    rebuilt = spark.read.parquet(f"{path}/records").join(checked, "digest").withColumn(
        "record", F.concat("header", stored_bytes, F.lit(b"\r\n\r\n")))
    is_response = F.col("record_type") == "response"
    body = F.substring("record", F.octet_length("header") + 1, F.octet_length("record") - F.octet_length("header") - 4)
    return rebuilt.select(
        "page_id", F.when(is_response, F.octet_length(body).cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(is_response, base32_sha1(body)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", F.when(is_response, body).otherwise(F.col("payload")).alias("payload"), "record")
