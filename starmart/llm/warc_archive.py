"""WARC archives of web pages, and a capture index over them in global order.

Archives are written by Spark's own text writer, whose line separator is the empty line pair
that ends every WARC record, so any file system that Spark reaches will do and a lost
executor's files are written again. Pages with equal payloads are stored once: the others
are revisit records that point to it. By default a file is compressed as one gzip stream;
readers that seek to single records need ``compression="none"``.

Reading parses the records by their lengths. The captures of each archive file form a run,
sorted where it is read. Runs meet by ranges of (URL key, time, record), and each range is
merged from its runs with a loser tree, so the index holds every URL's capture history in
order, over all archives. A URL with very many captures spans several ranges.

Defined results: a null payload is empty, empty payloads equal each other, a null URL has the key
``)/`` of an empty host, a null id is written as an empty one and holds a payload only if no other id does,
and repeated rows make one record each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import owners_of, stored, text_or_empty

#: Captures that one range of the merge holds, about.
HELD = 200_000

CAPTURE = (
    "url_key string, captured_at string, record_id string, run string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, file string, position long"
)
_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]
_ORDER = ["url_key", "captured_at", "record_id", "file", "position"]
_KEY = [_NAMES.index(c) for c in _ORDER]
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32: five hex digits make four letters."""
    hex_digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(hex_digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(url: Column, payload: Column, refers_to: Column) -> Column:
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(refers_to.isNull(), F.concat(http, payload)).otherwise(http)
    one_line = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers_to.isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), one_line), F.lit("")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(payload),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   records_per_file: int = 2000, compression: str = "gzip") -> None:
    """Write a record per page into a new ``folder`` of archives; of pages with equal payloads
    the largest id holds the payload."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_or_empty(payload_col).alias("payload"))
    digest = F.sha2("payload", 256)
    holders = rows.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    records = rows.join(holders, digest == F.col("digest"), "left").select(_record(
        F.col("url"), F.col("payload"), F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    ).alias("value"))
    records.write.option("maxRecordsPerFile", records_per_file).text(folder, compression=compression, lineSep="\r\n\r\n")


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: host labels from the right, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + ("?" + parts.query if parts.query else "")


def parse_archive(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive file, as tuples of :data:`CAPTURE`; positions count
    uncompressed bytes."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        lines = content[at:head_end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no WARC record at byte {at}")
        head = dict(x.split(": ", 1) for x in lines[1:])
        start, size = head_end + 4, int(head["Content-Length"])
        body = content.index(b"\r\n\r\n", start) + 4
        payload = content[body : start + size]
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        http = dict(x.split(": ", 1) for x in content[start : body - 4].decode().split("\r\n")[1:])
        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{name}: the payload at byte {at} doesn't match its digest")
        yield (
            url_key(head.get("WARC-Target-URI", "")), head["WARC-Date"], head["WARC-Record-ID"][1:-1], name, head["WARC-Type"],
            head.get("WARC-Refers-To", "<>")[1:-1] or None, int(http["Content-Length"]), digest, name, at,
        )
        at = start + size + 4


def merge_runs(runs: Iterable[list[tuple]], key: list[int]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there, so
    the next smallest tuple takes one comparison a level."""
    heads = [iter(r) for r in runs]
    k = len(heads)
    tops: list = [None] * k

    def pull(i: int) -> None:
        row = next(heads[i], None)
        tops[i] = ((1,), i, None) if row is None else ((0, *[row[c] for c in key]), i, row)

    for i in range(k):
        pull(i)
    losers = [-1] * k

    def climb(i: int) -> int:
        node = (i + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = i
                return -1
            if tops[losers[node]][:2] < tops[i][:2]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    winner = -1
    for i in range(k):
        winner = max(winner, climb(i))
    while k and tops[winner][2] is not None:
        yield tops[winner][2]
        pull(winner)
        winner = climb(winner)


def _read_runs(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        for name, content in zip(batch.path, batch.content):
            rows = sorted(parse_archive(name, content), key=lambda r: [r[c] for c in _KEY])
            yield pd.DataFrame(rows, columns=_NAMES)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
            runs.setdefault(row[3], []).append(row)
    out: list[tuple] = []
    for row in merge_runs(runs.values(), _KEY):
        out.append(row)
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=_NAMES)
            out = []
    yield pd.DataFrame(out, columns=_NAMES)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, ordered by URL key, time and record."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    runs = stored(files.mapInPandas(_read_runs, CAPTURE))
    ranges = runs.repartitionByRange(owners_of(spark, runs.count(), HELD), *_ORDER)
    return ranges.sortWithinPartitions("run", *_ORDER).mapInPandas(_merge, CAPTURE)
