"""Main text of web pages.

Markup settles most text: menus, headers, footers, sidebars, notices, adverts, forms, scripts and
comments of readers are dropped, and if a page marks its article (``article``, ``main`` or the
matching role), that is its text, repeated passages included. Inside an article a name counts only if all
of it means boilerplate ("share-buttons", not "market-share"), and never on a heading or as a section's id.

A marked article may be a mere teaser beside an unmarked text. If paragraphs of ``PARAGRAPH`` words or more
outside it hold more words than the article, the page counts as one that marks none.

An element dropped only for its class, its id or being a form may be a wrapper around the whole page.
If no article is marked outside such wrappers, the articles inside are the text, provided that they are
not boilerplate by name and are longer than what lies outside. If nothing at all lies outside, the
wrapper's own text counts.

All pages are compared with the others of their host. Blocks are boilerplate if half or more of their
words lie in runs of ``REPEAT`` words that are common on the host: on at least ``PAGES`` different pages
and on ``PAGE_SHARE`` of the host's. Articles may quote each other, so within marked ones a run must occur on
``MARKED_PAGES`` pages and on ``MARKED_SHARE`` of them, as only notices do.

Copies of an article must not erase it, so equal and nearly equal pages count as one. Two pages are nearly
equal if they have the same blocks once each leaves out one block, or all blocks of fewer than ``REPEAT``
words and one more, that hold at most ``COPY_SPARE`` of its words (a date, a view counter). Pages that
consist of boilerplate but for so little text look the same as copies, and keep it.

The words of a host are concatenated into one stream, and a suffix array over it finds the runs. Hosts of
over ``SMALL_HOST`` pages are cut into parts with a suffix array each, so that no task holds a whole host. A run
that is common on the host is at least as common in one of its parts; runs found there are then counted on
the whole host.

White space within a block becomes one space, and blocks are joined by line feeds. Null or empty
html gives an empty text. Null and malformed urls count as one host. Rows that repeat a page are treated alike.
Further columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage
from toolpath.llm.components import component_roots
from toolpath.sources.tables import read_table

REPEAT = 8  # a power of two
PAGES = 3
PAGE_SHARE = 0.004
COPY_SPARE = 0.25
MARKED_PAGES = 10
MARKED_SHARE = 0.5
SMALL_HOST = 200
PART_WORDS = 1 << 20
PARAGRAPH = 20
HASH_BATCH = 1 << 20

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = set("nav footer aside script style noscript template button select textarea iframe object svg head title dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar".split())
NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|share|sharing|social|related)"
)
# "no-sidebar" or "has-menu" describe a page, not a sidebar or menu.
BOILERPLATE = re.compile(rf"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-]){NAMES}(?:$|[\s_-])", re.IGNORECASE)
# Words that may accompany such a name without giving it another meaning.
BESIDE = r"(?:area|articles|bar|block|box|buttons?|container|content|form|icons?|inner|links?|list|media|posts?|section|stories|thread|unit|widget|wrap|wrapper)"
ONLY_BOILERPLATE = re.compile(rf"(?:{BESIDE}[_-])*{NAMES}(?:[_-](?:{NAMES}|{BESIDE}|\d+))*", re.IGNORECASE)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Blocks(HTMLParser):
    """Collects text by block: of marked articles, of the rest of the page, and of wrappers that may be boilerplate."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, list[tuple[int, str]]]] = []  # tag, dropped, where its text goes
        self.depths: Counter[str] = Counter()  # open elements of each tag
        self.blocks = 0
        # Blocks by number and text.
        self.article: list[tuple[int, str]] = []
        self.rest: list[tuple[int, str]] = []
        self.wrapped_article: list[tuple[int, str]] = []
        self.wrapped: list[tuple[int, str]] = []
        self.unused: list[tuple[int, str]] = []  # wrappers within wrappers
        self.text: list[str] = []

    def state(self) -> tuple[bool, list[tuple[int, str]]]:
        return self.open[-1][1:] if self.open else (False, self.rest)

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        if block:
            self.blocks += 1
            self.state()[1].append((self.blocks, block))
        self.text = []

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1][0] not in INLINE:
                self.end_block()
            self.depths[self.open.pop()[0]] -= 1

    def close_nearest(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Closes the innermost open ``tag``, unless one of ``within`` lies between."""
        for depth in range(len(self.open) - 1, -1, -1) if self.depths[tag] else ():
            if self.open[depth][0] == tag:
                self.close_to(depth)
                return
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            # A new block ends an open paragraph, a new list item the one before.
            self.close_nearest("p")
            if tag == "li":
                self.close_nearest("li", ("ul", "ol"))
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")} if attrs else {}
        dropped, place = self.state()
        within = place is self.article or place is self.wrapped_article
        role = given.get("role", "").lower()
        starts = tag in ("article", "main") or role in ("article", "main")
        if within:
            names = given.get("class", "").split() + ([given["id"]] if "id" in given and tag != "section" else [])
            named = tag not in HEADINGS and any(map(ONLY_BOILERPLATE.fullmatch, names))
        else:
            named = tag not in ("html", "body") and any(BOILERPLATE.search(given.get(k, "")) for k in ("class", "id"))
        dropped = dropped or tag in DROPPED or role in ROLES or "hidden" in given or (tag == "header" and not within)
        if starts and not within and (place is self.rest or not named):
            place = self.article if place is self.rest else self.wrapped_article
        elif tag == "form" or role == "form" or (named and not starts):
            dropped = dropped or within
            place = self.wrapped if place is self.rest else place if within else self.unused
        self.open.append((tag, dropped, place))
        self.depths[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.close_nearest(tag)

    def handle_data(self, data):
        if not self.state()[0]:
            self.text.append(data)


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks that remain."""
    parser = Blocks()
    parser.feed(UNFINISHED_TAG.sub("", html))
    parser.close()
    parser.close_to(0)
    parser.end_block()
    size = lambda blocks, least=1: sum(n for _, b in blocks if (n := b.count(" ") + 1) >= least)
    texts = lambda blocks: [b for _, b in sorted(blocks)]
    if parser.article:
        settled = size(parser.article) >= size(parser.rest, PARAGRAPH)
        return settled, texts(parser.article if settled else parser.article + parser.rest)
    if size(parser.wrapped_article) > size(parser.rest):
        return True, texts(parser.wrapped_article)
    return False, texts(parser.rest or parser.wrapped)


def parse_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, whether markup settled the text, its blocks and their number of words."""

    def run(frames):
        for frame in frames:
            found = [page_blocks(html or "") for html in frame["html"]]
            words = [sum(b.count(" ") + 1 for b in blocks) for _, blocks in found]
            yield frame[["page_id", "url"]].assign(settled=[s for s, _ in found], blocks=[b for _, b in found], words=words)

    schema = "page_id string, url string, settled boolean, blocks array<string>, words long"
    return pages.select(F.col("page_id").cast("string"), "url", "html").mapInPandas(run, schema)


def within_runs(starts: np.ndarray, n: int) -> np.ndarray:
    """Marks which of ``n`` words lie in runs that begin at ``starts``."""
    edges = np.zeros(n + 1, int)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_runs(stream: np.ndarray, page: np.ndarray, copies: np.ndarray | None = None, least: int = PAGES) -> np.ndarray:
    """Where runs of ``REPEAT`` words start that occur on ``least`` different pages.

    Pages with the same number in ``copies`` count as one.

    Suffixes are ranked by their first word, then by twice as many words each time. Ranks by
    ``REPEAT`` words tell all the runs that matter apart.
    """
    n, rank, width = len(stream), stream, 1
    while width < REPEAT:
        after = np.concatenate([rank[width:] + 1, np.zeros(min(width, n), rank.dtype)])
        _, rank = np.unique(rank * (n + 2) + after, return_inverse=True)
        width *= 2
    whole = np.arange(n) + REPEAT <= n
    whole[whole] = page[: n - REPEAT + 1] == page[REPEAT - 1 :] if n >= REPEAT else False
    seen = np.unique(np.stack([rank[whole], (page if copies is None else copies)[whole]]), axis=1)[0]
    common = np.bincount(seen, minlength=n + 1) >= least
    return np.flatnonzero(whole & common[rank])


def repeated_words(
    stream: np.ndarray, page: np.ndarray, copies: np.ndarray | None = None, least: int = PAGES
) -> np.ndarray:
    """Marks the words that lie in such runs."""
    return within_runs(repeated_runs(stream, page, copies, least), len(stream))


def own_blocks(blocks: list[str], repeated: np.ndarray) -> list[str]:
    """Drops blocks of which half or more of the words are repeated."""
    ends = np.cumsum([len(b.split()) for b in blocks])
    before = np.concatenate([[0], np.cumsum(repeated)])
    part = np.diff(before[ends], prepend=0) / np.diff(ends, prepend=0)
    return [b for b, p in zip(blocks, part) if p < 0.5]


def word_stream(pages: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all pages as numbers, with the page and the copies that each belongs to."""
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for b in own for w in b.split()], int) for own in pages["blocks"]]
    lengths = [len(w) for w in words]
    return np.concatenate(words), np.repeat(np.arange(len(words)), lengths), np.repeat(pages["copies"].to_numpy(), lengths)


def compare_host(host: pd.DataFrame) -> pd.DataFrame:
    """Blocks without boilerplate, for all different pages of a small host."""
    stream, page, copies = word_stream(host)
    repeated = repeated_words(stream, page, copies, host["least"].iloc[0])
    parts = np.split(repeated, np.flatnonzero(np.diff(page)) + 1)
    return host[["page"]].assign(blocks=[own_blocks(list(b), r) for b, r in zip(host["blocks"], parts)])


def run_hashes(host: str, blocks: list[str]) -> np.ndarray:
    """A hash of host and words for each run of ``REPEAT`` words, in order."""
    words = np.array([xxhash.xxh64_intdigest(w) for b in blocks for w in b.split()], np.uint64)
    n = max(len(words) - REPEAT + 1, 0)
    runs = np.full(n, xxhash.xxh64_intdigest(host), np.uint64)
    for i in range(REPEAT):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return runs.view(np.int64)


def compare_part(part: pd.DataFrame) -> pd.DataFrame:
    """Hashes of the runs that are common in a part of a large host."""
    stream, page, copies = word_stream(part)
    starts = repeated_runs(stream, page, copies, part["least_in_part"].iloc[0])
    ends = np.searchsorted(page[starts], np.arange(len(part)), side="right")
    begins = np.searchsorted(page, np.arange(len(part)))
    runs = [
        run_hashes(host, blocks)[own - begin]
        for host, blocks, own, begin in zip(part["host"], part["blocks"], np.split(starts, ends[:-1]), begins) if len(own)
    ]
    return pd.DataFrame({"run": np.unique(np.concatenate([np.empty(0, np.int64), *runs]))})


def copy_keys(host: str, blocks: list[str]) -> np.ndarray:
    """Hashes of the page's set of blocks without the little that copies may differ in."""
    words = {xxhash.xxh64_intdigest(b): b.count(" ") + 1 for b in blocks}
    spare = COPY_SPARE * sum(words.values())
    short = {h: n for h, n in words.items() if n < REPEAT}
    keys = set()
    for left_out in ({}, short):
        rest = spare - sum(left_out.values())
        if rest >= 0:
            key = xxhash.xxh64_intdigest(host)
            for h in words.keys() - left_out.keys():
                key ^= h
            keys |= {key} | {key ^ h for h, n in words.items() if n <= rest and h not in left_out}
    return np.array(list(keys), np.uint64).view(np.int64)


def per_page(pages: DataFrame, hashes: Callable[[str, list[str]], np.ndarray], name: str) -> DataFrame:
    """A row for each different hash of a page, with the page's columns other than host and blocks."""
    kept = [c for c in pages.columns if c not in ("host", "blocks")]

    def run(batches):
        for batch in batches:
            which, found, held = [], [], 0
            for i, (host, blocks) in enumerate(zip(batch["host"].to_pylist(), batch["blocks"].to_pylist())):
                found.append(np.unique(hashes(host, blocks)))
                which.append(np.full(len(found[-1]), i))
                held += len(found[-1])
                if held > HASH_BATCH or i == batch.num_rows - 1:
                    rows = pa.array(np.concatenate(which))
                    columns = [batch[c].take(rows) for c in kept]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found))], [*kept, name])
                    which, found, held = [], [], 0

    return pages.mapInArrow(run, ", ".join(f"{c} long" for c in [*kept, name]))


def number_copies(pages: DataFrame) -> DataFrame:
    """Adds ``copies``, a number that equals that of all nearly equal pages of the host."""
    keys = stage(per_page(pages.select("host", "page", "blocks"), copy_keys, "key"), "copy-keys")
    shared = keys.groupBy("key").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last")
    links = join_dimension(keys, stage(shared.select("key", "first"), "shared-keys"), "key")
    roots = component_roots(links.select(F.col("page").alias("a"), F.col("first").alias("b")))
    numbered = join_dimension(pages, roots.select(F.col("a").alias("page"), F.col("b").alias("copies")), "page", "left")
    return numbered.withColumn("copies", F.coalesce("copies", "page"))


def drop_common(frames):
    """Blocks without boilerplate, given the runs of each page that are common on its host."""
    for frame in frames:
        kept = []
        for host, blocks, common in zip(frame["host"], frame["blocks"], frame["common"]):
            if common is not None:
                runs = run_hashes(host, blocks)
                starts = np.flatnonzero(np.isin(runs, common))
                blocks = own_blocks(list(blocks), within_runs(starts, len(runs) + REPEAT - 1))
            kept.append(blocks)
        yield frame[["page"]].assign(blocks=kept)


def without_boilerplate(pages: DataFrame, least_pages: int = PAGES, share: float = PAGE_SHARE) -> DataFrame:
    """For different pages (host, page, blocks, words): page and the blocks that don't repeat within the host."""
    numbered = stage(number_copies(pages), "numbered-pages")
    least = F.greatest(F.lit(least_pages), F.ceil(F.count_distinct("copies") * share)).cast("long")
    parts = F.ceil(F.sum("words") / PART_WORDS)
    sizes = numbered.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), least.alias("least"), parts.alias("parts"))
    sizes = stage(sizes, "host-sizes")
    sized = join_dimension(numbered, sizes, "host")
    small, large = sized.where(F.col("pages") <= SMALL_HOST), sized.where(F.col("pages") > SMALL_HOST)
    schema = "page long, blocks array<string>"
    dealt = large.withColumn("least_in_part", F.ceil(F.col("least") / F.col("parts"))).withColumn("part", F.pmod("page", "parts"))
    found = stage(dealt.groupBy("host", "part").applyInPandas(compare_part, "run long").distinct(), "runs-in-parts")
    runs = per_page(large.select("host", "page", "blocks", "copies", "least"), run_hashes, "run")
    runs = stage(join_dimension(runs, found, "run", "left_semi"), "page-runs")
    common = runs.select("run", "least", "copies").distinct().groupBy("run", "least").count().where("count >= least")
    common = stage(common.select("run"), "common-runs")
    found = join_dimension(runs, common, "run", "left_semi").groupBy("page").agg(F.collect_list("run").alias("common"))
    compared = large.join(found, "page", "left").select("host", "page", "blocks", "common").mapInPandas(drop_common, schema)
    return small.groupBy("host").applyInPandas(compare_host, schema).union(compared)


def hosts_with_notices(pages: DataFrame) -> DataFrame:
    """Hosts with runs of words on ``MARKED_SHARE`` of the different pages in some part, by a suffix array over each.

    Words travel as 16-bit hashes, which may name a host too many but misses none.
    """

    def words(frames):
        seen: set[int] = set()
        for frame in frames:
            frame = frame[~frame["page"].isin(seen)].drop_duplicates("page")
            seen.update(frame["page"])
            codes = [np.array([xxhash.xxh32_intdigest(w) & 0xFFFF for b in own for w in b.split()], np.uint16).view(np.int16) for own in frame["blocks"]]
            yield frame[["host", "parts", "part", "page"]].assign(codes=codes)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("page")
        least = max(math.ceil(len(part) * MARKED_SHARE), MARKED_PAGES if part["parts"].iloc[0] == 1 else 1)
        page = np.repeat(np.arange(len(part)), part["codes"].map(len))
        stream = np.unique(np.concatenate(part["codes"].to_list()), return_inverse=True)[1]
        return part[["host"]].head(min(len(repeated_runs(stream, page, None, least)), 1))

    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.ceil(F.sum("words") / PART_WORDS).alias("parts"))
    large = stage(sizes.where(F.col("pages") >= MARKED_PAGES).select("host", "parts"), "host-parts")
    dealt = join_dimension(pages, large, "host").select("host", "parts", F.pmod("page", "parts").alias("part"), "page", "blocks")
    coded = dealt.mapInPandas(words, "host string, parts long, part long, page long, codes array<short>")
    return coded.groupBy("host", "part").applyInPandas(compare, "host string").distinct()


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars."""
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    parsed = stage(parse_pages(pages).withColumn("host", host).withColumn("page", F.xxhash64("host", "blocks")), "page-blocks")
    filled = parsed.where(F.size("blocks") > 0)
    marked, unmarked = filled.where("settled"), filled.where("not settled")
    noticed = stage(hosts_with_notices(marked), "hosts-with-notices")
    found = parsed.where(F.size("blocks") == 0).union(join_dimension(marked, noticed, "host", "left_anti").select(parsed.columns))
    found = found.select("page_id", "url", "blocks")
    for rows, limits in ((unmarked, (PAGES, PAGE_SHARE)), (join_dimension(marked, noticed, "host", "left_semi"), (MARKED_PAGES, MARKED_SHARE))):
        if not rows.isEmpty():
            different = stage(rows.select("host", "page", "blocks", "words").dropDuplicates(["page"]), "different-pages")
            compared = rows.select("page_id", "url", "page").join(without_boilerplate(different, *limits), "page")
            found = found.union(compared.select("page_id", "url", "blocks"))
    text = F.array_join("blocks", "\n")
    return found.select(
        F.col("page_id").cast(pages.schema["page_id"].dataType).alias("page_id"),
        "url",
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, sf_dir, "pages"))
