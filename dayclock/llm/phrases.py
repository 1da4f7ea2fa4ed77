"""Find benchmark passages in a corpus with a positional inverted index.

The index holds a posting (document, position) for every corpus token that some phrase
asks for. A phrase is looked up from its rarest term: the term's postings, moved back by
its offset in the phrase, say where the phrase would have to start. They are intersected
with the equally moved postings of the second rarest term, and what is left, little, with
those of all its other terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, free_name, sized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: everything in ASCII but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: All other characters; a class without negation is matched more than twice as fast.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
#: A document is known by its id (-1 for null) and the hash of its text, so that rows that
#: share an id but not a text stay apart.
DOC = ["doc_id", "text_key"]


def document_keys() -> list[Column]:
    return [F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_key")]


def words(text: str) -> Column:
    """The words of a text in order, as written; null for a null text."""
    return F.array_remove(F.split(text, BREAKS), "")


def plain(word: Column) -> Column:
    """A word with A-Z in lower case. ``translate`` looks up every character, so only words
    with characters beyond ASCII take it."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct runs of ``length`` consecutive words of the items (item_id, text): phrase
    (an id), terms, items. A shorter item is one phrase; one without words is none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - length, F.lit(0)))
    return (items.select("item_id", F.transform(words("text"), plain).alias("w")).where("size(w) > 0")
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i + 1, length))).alias("terms"))
            .groupBy("terms").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(F.xxhash64("terms").alias("phrase"), "terms", "items"))


class PhraseIndex:
    """Postings of all terms of ``phrases`` in ``docs``, and searches on them.

    ``docs`` needs doc_id and text; ``phrases`` has phrase (unique) and terms (an array
    of words). Null texts and empty phrases match nothing. Repeated rows of a document
    count once.
    """

    def __init__(self, work: Workspace, docs: DataFrame, phrases: DataFrame):
        self.work = work
        terms = phrases.select("phrase", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("offset", "term"))
        names = terms.select("term").distinct()
        vocabulary = work.save(names.select(
            "term", F.row_number().over(Window.orderBy("term")).alias("term_no")), "vocabulary")
        postings = (docs.select(*document_keys(), F.posexplode(words("text")).alias("at", "term"))
                    .withColumn("term", plain(F.col("term"))).join(sized(vocabulary), "term").select("term_no", *DOC, "at"))
        self.postings = work.save(postings, "postings")
        counts = self.postings.groupBy("term_no").agg(F.count("*").alias("n"))
        rarest = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
        # Phrases with a term that no document has can't occur.
        self.terms = work.save(
            terms.join(vocabulary, "term").join(counts, "term_no", "left")
            .withColumn("rank", F.row_number().over(rarest))
            .withColumn("least", F.min(F.coalesce("n", F.lit(0))).over(Window.partitionBy("phrase")))
            .where("least > 0").select("phrase", "n_terms", "offset", "term_no", "rank"), "terms")

    def _starts(self, rank: int) -> DataFrame:
        """Where phrases would start by the postings of their ``rank``-th rarest term."""
        wanted = self.terms.where(F.col("rank") == rank).select("phrase", "n_terms", "offset", "term_no")
        return (self.postings.join(sized(wanted), "term_no").where("at >= offset")
                .select(*DOC, "phrase", "n_terms", (F.col("at") - F.col("offset")).alias("start")))

    def _postings_of(self, found: DataFrame) -> DataFrame:
        """Postings of the documents in ``found``, each once."""
        docs = self.work.save(found.select(*DOC).distinct(), f"docs_{len(self.work.made)}")
        return self.postings.join(sized(docs), DOC, "left_semi")

    def exact(self) -> DataFrame:
        """Every occurrence of every phrase: doc_id, text_key, phrase, n_terms, start."""
        place = [*DOC, "phrase", "n_terms", "start"]
        single = self._starts(1).where("n_terms = 1").distinct()
        both = self.work.save(self._starts(1).where("n_terms > 1").join(self._starts(2), place, "left_semi")
                              .distinct(), "both")
        rest = self.terms.where("rank > 2").select("phrase", "offset", "term_no")
        open_terms = both.join(sized(self.work.save(rest, "rest")), "phrase").withColumn(
            "at", F.col("start") + F.col("offset"))
        met = (open_terms.join(self._postings_of(both), [*DOC, "term_no", "at"], "left_semi")
               .groupBy(*place).agg(F.count("*").alias("met")).where("met = n_terms - 2").drop("met"))
        return single.unionByName(both.where("n_terms = 2")).unionByName(met)

    def near(self, reach: int) -> DataFrame:
        """Places where all terms of a phrase lie, in any order, at most ``reach`` words
        from its rarest term: doc_id, text_key, phrase, at (of the rarest term)."""
        anchors = self.postings.join(sized(self.terms.where("rank = 1").select("phrase", "n_terms", "term_no")), "term_no")
        # Postings meet anchors in blocks of the text as long as the reach.
        block = F.floor(F.col("at") / (reach + 1))
        around = F.explode(F.array(*[F.floor(F.col("anchor") / (reach + 1)) + i for i in (-1, 0, 1)]))
        close = F.abs(F.col("at") - F.col("anchor")) <= reach
        place = [*DOC, "phrase", "anchor"]
        # The second rarest term leaves few anchors for which the others must be looked up.
        second = self.postings.join(sized(self.terms.where("rank = 2").select("phrase", "term_no")), "term_no").select(
            *DOC, "phrase", "at", block.alias("block"))
        spread = anchors.where("n_terms > 1").select(*DOC, "phrase", F.col("at").alias("anchor")).withColumn("block", around)
        met = self.work.save(spread.join(second, [*DOC, "phrase", "block"]).where(close).select(*place).distinct(), f"met_{reach}")
        wanted = self.terms.select("phrase", "term_no").distinct()
        needed = wanted.groupBy("phrase").agg(F.count("*").alias("needed"))
        open_terms = met.join(sized(self.work.save(wanted, f"wanted_{reach}")), "phrase").withColumn("block", around)
        whole = (open_terms.join(self._postings_of(met).withColumn("block", block), [*DOC, "term_no", "block"]).where(close)
                 .groupBy(*place).agg(F.countDistinct("term_no").alias("met"))
                 .join(needed, "phrase").where("met = needed").select(*DOC, "phrase", F.col("anchor").alias("at")))
        return anchors.where("n_terms = 1").select(*DOC, "phrase", "at").distinct().unionByName(whole)


def benchmark_hits(work: Workspace, docs: DataFrame, items: DataFrame, length: int = 10,
                   reach: int | None = None) -> DataFrame:
    """Documents that hold passages of the items: doc_id, text_key, n_hit (words inside
    a found window), items (ids as strings, sorted).

    With ``reach`` also near_items, and documents that have only those: items of which
    some window's words all lie at most ``reach`` words from the rarest one, in any order.
    """
    phrases = work.save(windows(items, length), "phrases")
    index = PhraseIndex(work, docs, phrases)
    found = work.save(index.exact(), "found")
    hit = (found.select(*DOC, F.explode(F.expr("sequence(start, start + n_terms - 1)")).alias("at")).distinct()
           .groupBy(*DOC).agg(F.count("*").alias("n_hit")))
    by_item = lambda places: (places.select(*DOC, "phrase").distinct().join(phrases.select("phrase", "items"), "phrase")
                              .select(*DOC, F.explode("items").alias("item")).groupBy(*DOC)
                              .agg(F.array_sort(F.collect_set("item")).alias("items")))
    hits = hit.join(by_item(found), DOC)
    if reach is None:
        return hits
    return hits.join(by_item(index.near(reach)).withColumnRenamed("items", "near_items"), DOC, "full_outer")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, by windows of 10 words.

    One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined ids of the items found), contaminated, n_near (items with a window whose
    words all lie within 20 words of its rarest one, so also where words were moved or
    put in between).
    """
    work = Workspace(spark, "document_contamination")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hits = work.save(benchmark_hits(work, docs, items, reach=20), "hits")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    every = docs.select(*document_keys(), F.col("doc_id").alias("id"), n_words.alias("n_words"))
    return every.join(hits, DOC, "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce(F.size("near_items"), F.lit(0)).cast("long").alias("n_near"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no passage of the items. Repeated rows stay or go together."""
    work = Workspace(spark, "drop_contaminated")
    hit_id, hit_key = free_name(docs, "hit_doc_id"), free_name(docs, "hit_text_key")
    hits = work.save(benchmark_hits(work, docs.select("doc_id", "text"), items, length).select(
        F.col("doc_id").alias(hit_id), F.col("text_key").alias(hit_key)), "hits")
    own_id, own_key = document_keys()
    same = (own_id == F.col(hit_id)) & (own_key == F.col(hit_key))
    return docs.join(sized(hits), same, "left_anti")
