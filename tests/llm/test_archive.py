"""Archives: an exact round trip, readable records, and the merged order."""

import base64
import datetime as dt
import glob
import gzip
import hashlib
import os
import random

from compare import data_dir
from toolpath.llm import archive
from toolpath.llm.archive import LoserTree, archive_pages, order, page_archive

SCHEMA = "page_id long, url string, html string, digest string, payload string"
WHEN = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def check(rows, pages):
    first = {}
    for page_id, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, html in pages:
        data = (html or "").encode()
        refers = first.get(html or "") if first.get(html or "") != page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id, len(data), digest, "response" if refers is None else "revisit", refers))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ordered = sorted(rows, key=lambda r: (r.history_range, r.history_row))
    keys = [(r.url_key, r.captured_at, r.archive, r.record_offset) for r in ordered]
    assert keys == sorted(keys)


def test_given_pages(spark, monkeypatch):
    monkeypatch.setattr(archive, "CAPTURES_PER_RANGE", 60)
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        pages = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()]
        check(page_archive(spark, root).collect(), pages)


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    rows = [(1, "http://a.example.com/x y\r\n", "é\r\n\r\nWARC/1.1"), (2, None, None), (3, "", ""), (None, "http://b.example", ""),
            (5, "http://[bad", "\x00" * 100), (4, "http://a.example.com", "long " * 300_000), (6, "x", "long " * 300_000),
            (None, "y", "only here")]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = archive_pages(table, str(tmp_path / "a"), WHEN).collect()
    check(found, [(p, h) for p, _, h in rows])
    assert archive_pages(table.limit(0), str(tmp_path / "b"), WHEN).count() == 0
    # Whole files are valid gzip, and a record can be read alone by its offset.
    texts = {p: (h or "").encode() for p, _, h in rows}
    for r in found:
        data = open(r.archive.removeprefix("file:"), "rb").read()
        assert gzip.decompress(data).count(b"WARC-Record-ID") >= 1
        alone = next(archive.members(data[r.record_offset :]))[1]
        if r.record_type == "response" and r.page_id is not None:
            assert alone.endswith(b"\r\n\r\n" + texts[r.page_id] + b"\r\n\r\n")
    assert len(glob.glob(str(tmp_path / "a" / "*" / "part-*"))) > 0


def test_files_are_closed_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "FILE_BYTES", 20_000)
    draw = random.Random(1)
    pages = [(i, f"http://a.example/{i}", "".join(draw.choices("abcdefgh", k=10_000))) for i in range(40)]
    rows = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"), WHEN).collect()
    check(rows, [(p, h) for p, _, h in pages])
    sizes = [os.path.getsize(f) for f in glob.glob(str(tmp_path / "a" / "*" / "part-*"))]
    assert len(sizes) > 5 and max(sizes) < 30_000


def test_loser_tree():
    draw = random.Random(5)
    for n in range(12):
        entries = [(str(draw.randint(0, 9)), "", 0, 0, "", "", 0, str(i % 7), i) for i in range(60)]
        lists = [sorted(entries[i :: max(n, 1)], key=order) for i in range(n)] + [[]]
        assert list(LoserTree(lists)) == (sorted(entries, key=order) if n else [])
