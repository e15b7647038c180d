"""Web archives: WARC files with revisit records, and one ordered index over all of them.

``write_archives`` writes a record per page, each in a gzip member of its own, so that a record can
be read by its offset. Of pages with equal payloads the one with the smallest page_id is stored in
full, the others as revisits that refer to it. Spark names the files (``.txt``); between two records
there is an empty gzip member, which readers skip.

``read_archives`` parses archive files into captures. Each file is a run of captures, sorted on the
spot by URL key and time. ``merge_runs`` merges the runs: Spark deals them into ranges of the order, and
each range is merged by a loser tree from the sorted segments that fall into it. The full sort key
includes the record, so a URL with very many captures is spread over ranges too.

Null html is an empty payload and a null url an empty one. A null page_id is written as ``none``, read
back as null, and never referred to while another page has the payload. Rows that repeat a page_id
and payload share one record type. Further columns are ignored.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import run_folder, stage
from toolpath.sources.tables import read_table

MIN_REVISIT_BYTES = 0
FILE_BYTES = 128 << 20
CAPTURES_PER_RANGE = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_offset long"
)
COLUMNS = [c.split()[0] for c in CAPTURE.split(", ")]


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, when: str) -> bytes:
    """One WARC record; a revisit if ``first_id`` is given."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    name = "none" if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {when}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first_id is not None:
        head[3:3] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, when: dt.datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes page_id, url and html as gzipped WARC files into a new folder.

    A file is closed once it holds ``FILE_BYTES``; each lies in a subfolder of its own.
    """
    stamp = when.strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha1(html).alias("digest"))
    firsts = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    marked = join_dimension(rows, stage(firsts, "repeated-payloads"), "digest", "left")

    def run(batches):
        task, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            members, files = [], []
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                members.append(gzip.compress(record(page_id, url, payload, None if first == page_id else first, stamp), 6, mtime=0))
                files.append(f"{task:06d}-{written // FILE_BYTES:04d}")
                written += len(members[-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(files, pa.string())], ["value", "file"])

    records = marked.select("page_id", "url", "payload", "first_id").mapInArrow(run, "value binary, file string")
    separator = gzip.compress(b"", mtime=0).decode("latin-1")
    (
        records.select(F.col("value").cast("string"), "file")
        .write.option("lineSep", separator)
        .option("encoding", "ISO-8859-1")
        .partitionBy("file")
        .text(path)
    )


def members(data: bytes):
    """Offset and content of each gzip member that has any."""
    at = 0
    while at < len(data):
        inflater, parts, end = zlib.decompressobj(31), [], at
        while not inflater.eof and end < len(data):
            parts.append(inflater.decompress(data[end : end + 65536]))
            end = min(end + 65536, len(data))
        content = b"".join(parts)
        if content:
            yield at, content
        at = end - len(inflater.unused_data)


def url_key(url: str) -> str:
    """Sorts pages by reversed host name, then by path: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def capture(content: bytes) -> tuple:
    """Index entry of one record, from its headers and, where it is stored, its payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) and int(m[1])
    stored = fields["WARC-Type"] == "response"
    size = len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if stored and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (url_key(unquote(fields["WARC-Target-URI"])), fields["WARC-Date"], page("WARC-Record-ID"), size, digest,
            fields["WARC-Type"], page("WARC-Refers-To"))


def order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[7], entry[8]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures of every archive file, each file's in order."""

    def run(batches):
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [(*capture(content), name, at) for at, content in members(data.as_py())]
                if found:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(sorted(found, key=order), columns=COLUMNS).astype(
                        {"page_id": "Int64", "refers_to": "Int64"}), schema=schema, preserve_index=False)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CAPTURE.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


class LoserTree:
    """Merges sorted lists: each inner node holds the loser of its match, so a step replays one path."""

    def __init__(self, lists: list[list[tuple]]):
        self.lists = [x for x in lists if x]
        self.at = [0] * len(self.lists)
        self.losers = [-1] * len(self.lists)
        self.winner = self.play(1) if self.lists else -1

    def head(self, i: int) -> tuple:
        """Exhausted lists lose against all others."""
        own = self.lists[i]
        return (0, order(own[self.at[i]])) if self.at[i] < len(own) else (1, ())

    def play(self, node: int) -> int:
        if node >= len(self.lists):
            return node - len(self.lists)
        a, b = self.play(2 * node), self.play(2 * node + 1)
        if self.head(b) < self.head(a):
            a, b = b, a
        self.losers[node] = b
        return a

    def __iter__(self):
        for _ in range(sum(map(len, self.lists))):
            best = self.winner
            yield self.lists[best][self.at[best]]
            self.at[best] += 1
            key, node = self.head(best), (best + len(self.lists)) // 2
            while node:
                other = self.head(self.losers[node])
                if other < key:
                    best, self.losers[node], key = self.losers[node], best, other
                node //= 2
            self.winner = best


def merge_runs(captures: DataFrame) -> DataFrame:
    """All captures with their place in the order of URL key and time: ``history_range``, then ``history_row``."""
    ranges = max(1, -(-captures.count() // CAPTURES_PER_RANGE))

    def merge(frames):
        runs = []
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                if not runs or order(row) < order(runs[-1][-1]):
                    runs.append([])  # a segment ends where the order falls back
                runs[-1].append(row)
        merged = pd.DataFrame(LoserTree(runs), columns=COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})
        yield merged.assign(history_range=TaskContext.get().partitionId(), history_row=range(len(merged)))

    dealt = captures.repartitionByRange(ranges, "url_key", "captured_at", "archive", "record_offset")
    return dealt.mapInPandas(merge, f"{CAPTURE}, history_range long, history_row long")


def archive_pages(pages: DataFrame, path: str, when: dt.datetime) -> DataFrame:
    """Archives pages, reads the archives back and returns the merged index."""
    write_archives(pages, path, when)
    return merge_runs(stage(read_archives(pages.sparkSession, path), "capture-runs"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page as of now, as read back from the archives."""
    found = archive_pages(read_table(spark, sf_dir, "pages"), run_folder(spark, "archives"), dt.datetime.now(dt.timezone.utc))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, *[c for c in found.columns if c not in first])
