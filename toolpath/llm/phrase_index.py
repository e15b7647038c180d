"""Benchmark decontamination through a positional inverted index.

``PhraseIndex.build`` stores the postings (term, document, position) of the training documents,
sorted by term within each file, so that a term's list is one contiguous range of a few row
groups. Each document also has a posting for its end, whose position is its number of words.

``PhraseIndex.phrases`` finds benchmark passages word for word. For each window of a passage it
takes the two rarest terms by their corpus frequency, shifts their lists by their offsets in the
passage and intersects them; only alignments that survive are compared in full.
``PhraseIndex.near`` finds sets of terms within a distance of each other, in any order.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Null texts and
texts without words match nothing. A passage shorter than the window is one window; an empty one
never occurs. Equal passages are searched once and reported under each item_id. Null item ids are
not reported. Rows that repeat doc_id and text are one document, repeated in the result. Further
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import ascii_lower, stage, text_or_empty
from toolpath.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
END = "\x00"  # cannot occur in a word
WINDOW = 10
DOC = ["doc_id", "text_key"]


def raw_words(column: str = "text") -> Column:
    """Words of a text in their own case."""
    return F.array_remove(F.split(text_or_empty(column), BETWEEN_WORDS), "")


def same_document(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key")
    )


class Passages:
    """Benchmark passages: distinct word sequences, their terms, and the items that hold them."""

    def __init__(self, benchmark: DataFrame, window: int = WINDOW):
        self.window = window
        items = benchmark.select("item_id", F.transform(raw_words(), ascii_lower).alias("words"))
        items = items.where(F.size("words") > 0)
        distinct = items.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        self.table = stage(
            distinct.select(
                F.monotonically_increasing_id().alias("passage"),
                "words",
                "item_ids",
                F.least(F.size("words"), F.lit(window)).alias("needed"),
            ),
            "passages",
        )
        self.terms = self.table.select("passage", "needed", F.posexplode("words").alias("at", "term"))
        self.vocabulary = self.terms.select("term").distinct()


class PhraseIndex:
    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(cls, documents: DataFrame, vocabulary: DataFrame | None = None) -> "PhraseIndex":
        """Stores the documents' postings; with a vocabulary, only those of terms that can be asked for."""
        tokens = documents.select(
            "doc_id",
            F.xxhash64(text_or_empty()).alias("text_key"),
            F.posexplode(F.concat(raw_words(), F.array(F.lit(END)))).alias("pos", "term"),
        ).withColumn("term", ascii_lower(F.col("term")))
        if vocabulary is not None:
            end = documents.sparkSession.createDataFrame([(END,)], "term string")
            tokens = join_dimension(tokens, vocabulary.select("term").union(end), "term", "left_semi")
        return cls(stage(tokens.select("term", *DOC, "pos").sortWithinPartitions("term", *DOC, "pos"), "postings"))

    def lengths(self) -> DataFrame:
        return self.postings.where(F.col("term") == END).select(*DOC, F.col("pos").cast("long").alias("n_words"))

    def phrases(self, passages: Passages) -> DataFrame:
        """Words inside an occurrence of a passage window: doc_id, text_key, pos, passage."""
        words = self.postings.where(F.col("term") != END)
        frequency = words.groupBy("term").count()
        ahead = W.partitionBy("passage").orderBy("at")
        # The terms of each window, rarest first. Windows start where enough words follow; a
        # window with an unseen term cannot occur.
        windows = (
            passages.terms.join(frequency, "term", "left")
            .withColumn("rarity", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "at", "term"))
            .withColumn("ranked", F.array_sort(F.collect_list("rarity").over(ahead.rowsBetween(0, passages.window - 1))))
            .where((F.size("ranked") == F.col("needed")) & (F.col("ranked")[0]["n"] > 0))
            .withColumn("second", F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0]))
        )
        pairs = stage(
            windows.select(
                "passage",
                F.col("ranked")[0]["term"].alias("term"),
                F.col("ranked")[0]["at"].alias("at"),
                F.col("second")["term"].alias("second_term"),
                F.col("second")["at"].alias("second_at"),
            ).distinct(),
            "rarest-terms",
        )
        # Lists of the rarest term, shifted to where the passage would begin ...
        rarest = join_dimension(words, pairs, "term").select(
            *DOC,
            "passage",
            (F.col("pos") - F.col("at")).alias("begin"),
            F.col("second_term").alias("term"),
            (F.col("pos") - F.col("at") + F.col("second_at")).alias("pos"),
        )
        # ... intersected with those of the second rarest.
        second = join_dimension(words, pairs.select(F.col("second_term").alias("term")).distinct(), "term", "left_semi")
        aligned = stage(
            rarest.alias("a")
            .join(
                second.alias("b"),
                same_document("a", "b") & (F.col("a.pos") == F.col("b.pos")) & (F.col("a.term") == F.col("b.term")),
                "left_semi",
            )
            .select(*DOC, "passage", "begin")
            .distinct(),
            "aligned-passages",
        )
        expected = join_dimension(aligned, passages.terms, "passage").select(
            *DOC, "passage", "needed", "begin", "at", "term", (F.col("begin") + F.col("at")).alias("pos")
        )
        held = join_dimension(words, aligned.select("text_key").distinct(), "text_key", "left_semi")
        equal = expected.alias("a").join(
            held.alias("b"),
            same_document("a", "b") & (F.col("a.pos") == F.col("b.pos")) & (F.col("a.term") == F.col("b.term")),
            "left_semi",
        )
        one = W.partitionBy(*DOC, "passage", "begin")
        runs = equal.distinct().withColumn("run", F.col("at") - F.row_number().over(one.orderBy("at")))
        long_enough = F.count(F.lit(1)).over(W.partitionBy(*DOC, "passage", "begin", "run")) >= F.col("needed")
        return runs.withColumn("whole", long_enough).where("whole").select(*DOC, "pos", "passage")

    def near(self, queries: DataFrame, distance: int) -> DataFrame:
        """Documents where all terms of a query lie within ``distance`` words after or before its rarest.

        ``queries`` has a ``query`` key and an array ``terms``; returns query, doc_id and the
        position of the rarest term.
        """
        words = self.postings.where(F.col("term") != END)
        terms = queries.select("query", F.explode(F.array_distinct("terms")).alias("term"))
        counted = terms.join(words.groupBy("term").count(), "term", "left").na.fill(0, ["count"])
        ranked = counted.groupBy("query").agg(
            F.min(F.struct("count", "term")).alias("rarest"), F.count(F.lit(1)).alias("n_terms")
        )
        anchors = words.join(
            ranked.where("rarest.count > 0").select("query", "n_terms", F.col("rarest.term").alias("term")), "term"
        )
        # Positions are cut into blocks of one distance; a partner lies in the same or a next block.
        block = F.floor(F.col("pos") / distance)
        anchors = anchors.withColumn("block", F.explode(F.array(block - 1, block, block + 1))).drop("term")
        lists = words.join(terms, "term").withColumn("block", block)
        met = (
            anchors.alias("a")
            .join(
                lists.alias("b"),
                same_document("a", "b")
                & (F.col("a.query") == F.col("b.query"))
                & (F.col("a.block") == F.col("b.block"))
                & (F.abs(F.col("a.pos") - F.col("b.pos")) <= distance),
            )
            .groupBy("a.query", "a.doc_id", "a.text_key", "a.pos", "a.n_terms")
            .agg(F.count_distinct("b.term").alias("n_met"))
        )
        return met.where("n_met = n_terms").select("query", "doc_id", "pos")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 and whether it holds benchmark text."""
    passages = Passages(benchmark, window)
    index = PhraseIndex.build(documents, passages.vocabulary)
    hits = stage(index.phrases(passages), "passage-words")
    n_hit = hits.groupBy(*DOC).agg(F.count_distinct("pos").alias("n_hit"))
    items = (
        join_dimension(hits.select(*DOC, "passage").distinct(), passages.table.select("passage", "item_ids"), "passage")
        .groupBy(*DOC)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids"))).cast("array<string>")).alias("items"))
    )
    found = n_hit.alias("a").join(items.alias("b"), same_document("a", "b")).select("a.*", "b.items")
    return (
        index.lengths()
        .alias("a")
        .join(found.alias("b"), same_document("a", "b"), "left")
        .select(
            "a.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")).cast("binary"), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
