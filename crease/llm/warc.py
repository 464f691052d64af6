"""Store web pages as WARC archives with a two-level capture index.

Archives are written by Spark's own text writer, so a lost task leaves no half record
and any store Spark can write to will do.  The index follows the usual layout for large
crawls: one line per record, sorted by a key with the host reversed, packed into
compressed blocks; and a sparse directory with the first key of every block.  A lookup
binary-searches the directory, unpacks one block and reads only the record's byte range.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import text_column
from crease.llm.url_filter import url_host
from crease.session import fresh_path
from crease.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
# Records in one archive file, and index lines in one compressed block.
FILE_RECORDS = 2000
BLOCK_LINES = 3000
# Payloads from this size on are stored once; later copies only refer to them.
MIN_REVISIT_BYTES = 0

LINE = "key string, page_id string, digest string, type string, refers_to string, size long, file string, start long, length long"
FIELDS = [f.split()[0] for f in LINE.split(", ")]


def capture_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels reversed, then what follows the host."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.concat(host, F.lit(")"), F.coalesce(F.when(url.contains("://"), rest).otherwise(url), F.lit("")))


def base32_digest(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32."""
    # Twenty bits at a time: five hex digits are four base32 digits.
    parts = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.array_join(F.flatten(F.transform(F.array(*parts), lambda n: F.transform(
        F.array(*map(F.lit, (15, 10, 5, 0))),
        lambda shift: F.substring(F.lit(BASE32), F.call_function("shiftright", n, shift).bitwiseAND(31) + 1, 1)))), "")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest id is a response and the others revisit it (rows that repeat that id too are
    responses; without ids all are).  NULL payloads are empty, NULL urls are left out of the header.
    """
    # Line ends in a url would end its header.
    rows = pages.select(pages[id_col].cast("string").alias("id"), pages[id_col].alias("order"),
                        F.regexp_replace(pages[url_col], r"[\r\n]+", " ").alias("url"),
                        text_column(pages, payload_col, "payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("digest", base32_digest(F.col("sha1"))).withColumn("size", F.octet_length("payload"))
    first = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("order").alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1 and first is not null").select(F.col("digest").alias("same"), "first"))
    rows = rows.join(first, F.col("digest") == F.col("same"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("order").eqNullSafe(F.col("first"))
    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce("id", F.lit("")))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first").cast("string")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body")))
    (rows.withColumn("body", body).select(F.concat(header, F.lit(END), F.col("body")).alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, HTTP payload and end of the record at ``start``."""
    split = data.index(b"\r\n\r\n", start)
    lines = data[start:split].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no record at byte {start}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = split + 4 + int(headers["Content-Length"])
    body = data.index(b"\r\n\r\n", split + 4) + 4
    http = dict(x.split(": ", 1) for x in data[split + 4:body - 4].decode().split("\r\n")[1:])
    return headers | {"Payload-Length": http["Content-Length"]}, data[body:end], end + 4


def _name(value: str | None) -> str | None:
    return value and (value.removeprefix("<urn:page:").removesuffix(">") or None)


def _records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One index line per record of whole archive files."""
    for batch in files:
        for path, data in zip(batch["path"], batch["content"]):
            at, lines = 0, []
            while at < len(data):
                headers, _, end = read_record(data, at)
                lines.append((headers.get("WARC-Target-URI"), _name(headers["WARC-Record-ID"]),
                              headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                              _name(headers.get("WARC-Refers-To")), int(headers["Payload-Length"]), path, at, end - at))
                at = end
            yield pd.DataFrame(lines, columns=["url", *FIELDS[1:]])


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compressed blocks of sorted index lines."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch])
        while len(waiting) >= BLOCK_LINES:
            yield _block(waiting[:BLOCK_LINES])
            waiting = waiting[BLOCK_LINES:]
    if waiting is not None and len(waiting):
        yield _block(waiting)


def _block(lines: pd.DataFrame) -> pd.DataFrame:
    text = lines.to_json(orient="values")
    return pd.DataFrame({"first_key": [lines["key"].iloc[0]], "last_key": [lines["key"].iloc[-1]],
                         "lines": [zlib.compress(text.encode())]})


def unpack(block: bytes) -> pd.DataFrame:
    """The index lines of a compressed block."""
    return pd.DataFrame(json.loads(zlib.decompress(block)), columns=FIELDS)


def write_index(spark: SparkSession, archive: str, path: str) -> None:
    """Index all records below ``archive``: blocks in ``path/blocks``, the directory in ``path/directory``."""
    lines = (_files(spark, archive).mapInPandas(_records, LINE.replace("key", "url", 1))
             .withColumn("key", capture_key(F.col("url"))).select(*FIELDS))
    blocks = (lines.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
              .mapInPandas(_pack, "first_key string, last_key string, lines binary"))
    blocks.write.parquet(f"{path}/blocks")
    (spark.read.parquet(f"{path}/blocks").select("first_key", "last_key", F.xxhash64("lines").alias("block"))
     .write.parquet(f"{path}/directory"))


def _files(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archive).select("path", "content")


def read_captures(spark: SparkSession, archive: str, index: str) -> DataFrame:
    """Every indexed record, its payload checked: ``key, page_id, digest, type, refers_to, size, payload``.

    Payloads are checked where the archive files are read, then meet their index lines; a
    caller that does not select them has none shuffled.  A revisit has no payload of its own
    (NULL).  Damaged payloads are an error.
    """
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["lines"]:
                yield unpack(block)

    def payloads(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for path, data in zip(batch["path"], batch["content"]):
                at, found = 0, []
                while at < len(data):
                    headers, payload, end = read_record(data, at)
                    response = headers["WARC-Type"] == "response"
                    if response and b32encode(sha1(payload).digest()).decode() != headers["WARC-Payload-Digest"].removeprefix("sha1:"):
                        raise ValueError(f"damaged record at byte {at} of {path}")
                    found.append((path, at, payload.decode() if response else None))
                    at = end
                yield pd.DataFrame(found, columns=["path", "at", "payload"])

    entries = spark.read.parquet(f"{index}/blocks").select("lines").mapInPandas(lines, LINE)
    records = _files(spark, archive).mapInPandas(payloads, "path string, at long, payload string")
    return entries.join(records, (F.col("file") == F.col("path")) & (F.col("start") == F.col("at"))).select(*FIELDS[:6], "payload")


def find_captures(spark: SparkSession, index: str, url: str) -> list[dict]:
    """Index lines of one URL: binary search in the directory, then in the blocks it names."""
    key = spark.range(1).select(capture_key(F.lit(url))).first()[0]
    directory = sorted(map(tuple, spark.read.parquet(f"{index}/directory").collect()))
    last = bisect_right(directory, key, key=lambda row: row[0])
    first = bisect_left(sorted(row[1] for row in directory), key)
    wanted = [row[2] for row in directory[first:last]]
    if not wanted:
        return []
    blocks = spark.read.parquet(f"{index}/blocks").where(F.col("first_key") <= key).where(F.col("last_key") >= key)
    found = []
    for row in blocks.where(F.xxhash64("lines").isin(wanted)).select("lines").toLocalIterator():
        lines = unpack(row.lines)
        start, end = lines["key"].searchsorted(key, "left"), lines["key"].searchsorted(key, "right")
        found += lines[start:end].to_dict("records")
    return found


def read_range(spark: SparkSession, file: str, start: int, length: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, reading only its bytes from any store Spark knows."""
    jvm, path = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(start)
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
    headers, payload, _ = read_record(data)
    return headers, payload


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table, index it and read every capture back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    pages = read_table(spark, root, "pages")
    archive, index = fresh_path(spark, "warc"), fresh_path(spark, "warc-index")
    write_archive(pages, archive)
    write_index(spark, archive, index)
    kind = pages.schema["page_id"].dataType
    return read_captures(spark, archive, index).select(
        F.col("page_id").cast(kind).alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"))
