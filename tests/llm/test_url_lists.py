"""URL lists against a plain replay of every change. Hosts and dates are made up for the test."""

import datetime as dt
import random
from urllib.parse import urlsplit

from toolpath.llm.url_lists import filter_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, entry string, lists string"
CHANGES = "list_name string, entry string, listed boolean, changed_at timestamp, url string"


def covers(entry, url):
    host, _, path = entry.partition("/")
    parts = urlsplit(url)
    own = (parts.hostname or "").lower()
    if path:
        inside = [s for s in parts.path.split("/") if s]
        steps = [s for s in path.split("/") if s]
        return own == host.lower() and inside[: len(steps)] == steps
    return own == host.lower() or own.endswith("." + host.lower())


def expected(captures, changes):
    out = []
    for page_id, url, at in captures:
        state = {}
        for name, entry, listed, when in sorted((c for c in changes if None not in (c[0], c[1], c[3])), key=lambda c: (c[3], not c[2])):
            if url is not None and at is not None and when <= at and covers(entry, url):
                state[name, entry] = listed
        lists = sorted({name for (name, _), on in state.items() if on})
        out.append((page_id, url, at, bool(lists), lists))
    return sorted(out, key=repr)


def test_random_histories(spark):
    draw = random.Random(11)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randint(0, 400))
    hosts = ["example.com", "a.example.com", "b.a.example.com", "example.org", "xexample.com"]
    captures = [(i, f"http{'s' * draw.randint(0, 1)}://{draw.choice(hosts)}{draw.choice(['', '/', '/x', '/x/y.html?q=/z', '/xy'])}", day())
                for i in range(400)]
    changes = [(draw.choice(["ads", "malware"]), draw.choice(hosts) + draw.choice(["", "", "/x", "/x/y.html"]), draw.random() < 0.6, day())
               for _ in range(80)]
    check(spark, captures, changes)


def check(spark, captures, changes):
    got = filter_captures(spark.createDataFrame([(*c, "", "") for c in captures], CAPTURES),
                          spark.createDataFrame([(*c, "") for c in changes], CHANGES))
    rows = sorted(((r.page_id, r.url, r.fetched_at, r.blocked, r.lists) for r in got.collect()), key=repr)
    assert rows == expected(captures, changes)


def test_odd_rows_and_empty_tables(spark):
    at = dt.datetime(2024, 3, 1)
    captures = [(1, None, at), (2, "http://a.com", None), (None, "http://A.com:80/", at), (4, "HTTP://user@a.com/p#f", at),
                (4, "HTTP://user@a.com/p#f", at), (5, "", at), (6, "http://b.com/" + "deep/" * 500, at)]
    changes = [("l", "a.com", True, at), (None, "a.com", True, at), ("l", None, True, at), ("l", "b.com", True, None),
               ("m", "a.com", True, at), ("m", "a.com", False, at), ("l", "b.com/deep", True, at - dt.timedelta(days=4000))]
    check(spark, captures, changes)
    check(spark, captures, [])
    check(spark, [], changes)
