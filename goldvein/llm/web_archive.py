"""Web archives: writing pages as WARC records, reading them back, and a merged capture index.

Records are written by Spark's text writer, one archive file per task, with the
record end as line separator. Pages whose payload equals that of another page
become ``revisit`` records that point to it and carry no payload.

Reading parses each archive by its records' lengths and yields its index
entries as a sorted run. The runs are dealt out by ranges of URL key and time,
and each range merges its part of all runs with a loser tree, so that the index
as a whole lists every URL's captures in order. A URL with very many captures is
split by time like any other range.

A null payload is an empty one, and a null URL leaves the header out. Blanks and
control characters in URLs are written as %20. Rows that repeat an id and a
payload are all written.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.llm.sizes import broadcast_if_small
from goldvein.session import cut_lineage

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Base-32 digits as Spark's number conversion writes them, and as digests are written.
CONVERTED, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = (
    "url_key string, captured string, id long, file string, offset long, length long,"
    " payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def payload_digest(payload: Column) -> Column:
    """Base-32 SHA-1 of a text in UTF-8."""
    hexadecimal = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONVERTED, BASE32)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: Column,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    file_bytes: int = 256_000_000,
) -> None:
    """Write every page to WARC files in the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id holds
    the payload and the others refer to it. No file is larger than ``file_bytes``, unless one record is.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        payload_digest(payload).alias("digest"), F.octet_length(payload).alias("bytes"),
    )
    known = cut_lineage(rows.select("id", "digest", "bytes"))
    first = known.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("refers_to"), F.min("id").alias("low")
    ).where("low < refers_to")
    revisits = known.join(first, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()
    longest = known.agg(F.max("bytes")).first()[0] or 0

    def head(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    uri = lambda c: F.concat(F.lit("<urn:x-page:"), F.col(c).cast("string"), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    length = F.lit(len(HTTP_HEAD)) + F.when(again, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        head("WARC-Type", F.when(again, "revisit").otherwise("response")),
        head("WARC-Record-ID", uri("id")),
        head("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        head("WARC-Date", F.col("captured")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        head("WARC-Refers-To", uri("refers_to")),
        head("WARC-Profile", F.when(again, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        head("Content-Length", length.cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
        F.when(again, "").otherwise(F.col("payload")),
    )
    per_file = max(1, min(10_000, file_bytes // (longest + 1000)))
    (
        rows.join(broadcast_if_small(revisits), ["id", "digest"], "left").select(record.alias("value"))
        .write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(folder)
    )


def records(archive: memoryview) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """Offset, length, headers and block of each record of an archive."""
    raw, at = bytes(archive), 0
    while at < len(raw):
        body = raw.index(b"\r\n\r\n", at) + 4
        lines = raw[at : body - 4].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        end = body + int(headers["Content-Length"])
        yield at, end + 4 - at, headers, archive[body:end]
        at = end + 4


def url_key(url: str) -> str:
    """Sort key of a URL: the host's names from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path.rstrip('/') or '/'}{query}".lower()


def index_entry(file: str, offset: int, length: int, headers: dict[str, str], block: memoryview) -> tuple:
    """Index entry of a record, its payload measured and hashed anew."""
    page = lambda name: int(headers[name][len("<urn:x-page:") : -1]) if name in headers else None
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = None
    if kind == "response":
        payload = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4 :]
        size = len(payload)
        if b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{file} at {offset}: the payload does not match its digest")
    return (
        url_key(headers.get("WARC-Target-URI", "")), headers.get("WARC-Date", ""), page("WARC-Record-ID"),
        file, offset, length, size, digest, kind, page("WARC-Refers-To"),
    )


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    """Index entries as an Arrow batch."""
    columns = zip(*rows, strict=True)
    kinds = {"string": pa.string(), "long": pa.int64()}
    named = [c.split() for c in INDEX.split(",")]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, kinds[kind]) for v, (_, kind) in zip(columns, named, strict=True)], [n for n, _ in named]
    )


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of its match, so that replacing the
    overall winner replays only the matches on its way up."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x[:3], a) <= (y[:3], b))

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            held = self.losers[node]
            if held < 0:
                self.losers[node] = run
                return
            if self._beats(held, run):
                self.losers[node], run = run, held
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head
            run = self.losers[0]
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the index: the runs of all archives, laid one after the other, merged into one."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(row[3], []).append(row)
    rows = []
    for row in LoserTree([iter(r) for r in runs.values()]):
        rows.append(row)
        if len(rows) == 10_000:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all archives in ``folder``, ordered by URL key, time and page id.

    The payload size of a revisit is that of the record it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                found = records(memoryview(content.as_buffer()))
                if run := sorted((index_entry(path.as_py(), *r) for r in found), key=lambda e: e[:3]):
                    yield batch_of(run)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = cut_lineage(files.mapInArrow(read, INDEX))
    sizes = runs.where("record_type = 'response'").groupBy(F.col("id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("referred_bytes")
    )
    again = runs.where("record_type = 'revisit'").join(sizes, "refers_to", "left")
    whole = runs.where("record_type = 'response'").unionByName(
        again.withColumn("payload_bytes", F.col("referred_bytes")).drop("referred_bytes")
    )
    order = ["url_key", "captured", "id"]
    return (
        whole.select(runs.columns).repartitionByRange(*order)
        .sortWithinPartitions("file", *order).mapInArrow(merged, INDEX)
    )
