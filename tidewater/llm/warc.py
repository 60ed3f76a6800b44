"""Write pages as WARC archives, and index archives in one global order by address and time.

The index is built by an external merge: each batch of records read from an archive is sorted by URL
key and timestamp on its own, cut at common key bounds, and the sorted pieces between two bounds are
merged by a loser tree in one task. An address with very many captures is cut by time as well.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import store

LEAST_SHARED = 1000  # bytes; shorter payloads are always stored
RECORDS_PER_FILE = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ["url_key", "timestamp", "page_id"]
CAPTURES = """url_key string, timestamp string, page_id long, url string, record_type string,
    payload_bytes long, payload_digest string, refers_to long, archive string, offset long, length long"""


def _header(name: str, value: Column) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC/1.1 record per row of ``pages`` (page_id, url, html) into gzipped files.

    Of rows with equal payloads of LEAST_SHARED bytes or more, that with the greatest page_id keeps
    the payload; the others become revisit records that refer to it. A null html is an empty
    payload. A null url leaves the address out. Blanks in a url are percent-encoded. Rows without a
    page_id always keep their payload. ``captured_at`` dates the records.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8"))).withColumn("bytes", F.octet_length("html"))
    kept = store(rows.where(f"bytes >= {LEAST_SHARED}").groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
                 .select(F.col("digest").alias("same"), "original"), "originals")
    rows = rows.join(kept, F.col("digest") == F.col("same"), "left")
    again = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    url = F.col("url")
    for c in "\r\n\t ":
        url = F.replace(url, F.lit(c), F.lit(f"%{ord(c):02X}"))
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("page_id")),
        _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Payload-Length", F.col("bytes").cast("string")),
        _header("WARC-Profile", F.when(again, PROFILE)),
        _header("WARC-Refers-To", F.when(again, name("original"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str | None) -> str:
    """Address with the host's labels reversed, so that a domain's pages sort together."""
    head, sep, rest = (url or "").partition("://")
    if not sep:
        return (url or "").lower()
    cut = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _capture_id(text: str | None) -> int | None:
    number = (text or "").removeprefix("<urn:capture:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_archive(name: str, content: bytes) -> Iterator[dict]:
    """The records of one archive. A payload that doesn't match its digest or length is an error."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no record at byte {at}")
        head = dict(x.split(": ", 1) for x in lines[1:])
        end = body + int(head["Content-Length"])
        payload = data[data.index(b"\r\n\r\n", body) + 4:end]
        digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
        if len(digest) == 32:
            digest = base64.b32decode(digest).hex()
        if head["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"{name}: damaged payload at byte {at}")
        yield {"url_key": url_key(head.get("WARC-Target-URI")),
               "timestamp": "".join(c for c in head["WARC-Date"] if c.isdigit())[:14],
               "page_id": _capture_id(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
               "record_type": head["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
               "refers_to": _capture_id(head.get("WARC-Refers-To")), "archive": name, "offset": at, "length": end - at}
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder; offsets count uncompressed bytes."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                if rows := list(parse_archive(name.as_py().rsplit("/", 1)[-1], content.as_py())):
                    yield pa.RecordBatch.from_pylist(rows)
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content").mapInArrow(parse, CAPTURES)


class LoserTree:
    """Merge sorted sequences: each step replays one path from the last winner's leaf to the root."""

    def __init__(self, runs: list[list]):
        self.runs, self.at, self.k = runs, [0] * len(runs), len(runs)
        self.tree = [-1] * self.k
        for leaf in range(self.k):
            self._replay(leaf)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run a's next element comes before run b's; an exhausted run comes last."""
        if self.at[a] == len(self.runs[a]) or self.at[b] == len(self.runs[b]):
            return self.at[a] < len(self.runs[a])
        return (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _replay(self, winner: int) -> None:
        node = (winner + self.k) // 2
        while node:
            if self.tree[node] < 0:  # still being built: wait here for the other side
                self.tree[node] = winner
                return
            if self._beats(self.tree[node], winner):
                self.tree[node], winner = winner, self.tree[node]
            node //= 2
        self.tree[0] = winner

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, position in it) of every element in order."""
        for _ in range(sum(map(len, self.runs))):
            run = self.tree[0]
            yield run, self.at[run]
            self.at[run] += 1
            self._replay(run)


def _keys(table: pa.Table | pa.RecordBatch) -> list[tuple]:
    return [(u or "", t or "", -1 if p is None else p) for u, t, p in zip(*(table[c].to_pylist() for c in ORDER))]


def merge_index(captures: DataFrame, samples_per_range: int = 30) -> DataFrame:
    """``captures`` in one global order by url_key, timestamp and page_id, as (range, place).

    Key ranges are as many as spark.sql.shuffle.partitions. Their bounds come from a sample, which
    sets how even the ranges are and nothing else: every row is merged. Ties keep either order.
    """
    spark = captures.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, captures.count() // (ranges * samples_per_range))
    sample = sorted((r[0] or "", r[1] or "", -1 if r[2] is None else r[2])
                    for r in captures.where(F.pmod(F.xxhash64(*ORDER), F.lit(every)) == 0).select(*ORDER).collect())
    bounds = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            order = sorted(range(len(keys)), key=keys.__getitem__)
            run, keys = batch.take(pa.array(order, pa.int64())), [keys[i] for i in order]
            places = [0, *(bisect.bisect_left(keys, b) for b in bounds), len(keys)]
            parts = [(k, run.slice(a, b - a)) for k, (a, b) in enumerate(zip(places, places[1:])) if a < b]
            blocks = []
            for _, part in parts:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as out:
                    out.write_batch(part)
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array(blocks, pa.binary())],
                                             names=["range", "run"])

    def merge(table: pa.Table) -> pa.Table:
        runs = [pa.ipc.open_stream(x.as_py()).read_all() for x in table["run"]]
        starts = [0]
        for r in runs:
            starts.append(starts[-1] + len(r))
        order = [starts[r] + i for r, i in LoserTree([_keys(r) for r in runs])]
        out = pa.concat_tables(runs).take(pa.array(order, pa.int64()))
        out = out.append_column("range", pa.array([table["range"][0].as_py()] * len(out), pa.int32()))
        return out.append_column("place", pa.array(range(len(out)), pa.int64()))

    return (captures.mapInArrow(cut, "range int, run binary").groupBy("range")
            .applyInArrow(merge, f"{CAPTURES}, range int, place long"))


def archive_and_index(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path``, read them back and return their merged index.

    One row per page: page_id, payload_bytes, payload_digest, record_type and refers_to, then where
    the record lies and its place in the global order. An empty table gives an empty index.
    """
    write_archives(pages, path)
    index = merge_index(store(read_archives(pages.sparkSession, path), "captures"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])
