"""Language identification with bit-sliced Bloom filters of n-grams.

Tables of 64-bit masks serve 64 languages each: bit ``i`` of a slot says that language
``i`` of the table has an n-gram there. The slots of an n-gram, combined with AND, name every language
that contains it, false positives aside. A text gets the language whose n-grams cover
it best, after the expected false positives of each language are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a text without letters, or any text without a learned language, gets.
UNKNOWN = "und"
#: Languages in one table of masks.
MASK_BITS = 64
SLOT_BITS = 18
#: Odd multipliers, one per hash function of the filters.
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Shorter texts may share no n-gram with other texts in their language.
LEAST_NGRAMS = 50
BLANKS = 0x20202020
#: ASCII letters in lower case, other ASCII characters as blanks, the rest unchanged.
PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass
class LanguageFilters:
    languages: list[str]  # bit i % 64 of table i // 64 stands for languages[i]
    masks: np.ndarray  # uint64, tables of 2**SLOT_BITS slots, one after the other

    def tables(self) -> np.ndarray:
        return self.masks.reshape(-1, 1 << SLOT_BITS)

    def false_rates(self) -> np.ndarray:
        """Share of foreign n-grams that each language's filter claims all the same."""
        return np.array([np.mean(self.tables()[i // MASK_BITS] >> np.uint64(i % MASK_BITS) & np.uint64(1)) ** len(FACTORS)
                         for i in range(len(self.languages))])

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language's filter claims."""
        places, found = slots(grams), []
        for number, table in enumerate(self.tables()):
            first, *more = (table[at] for at in places)
            for other in more:
                first &= other
            found += [np.count_nonzero(first & np.uint64(1 << i))
                      for i in range(min(MASK_BITS, len(self.languages) - number * MASK_BITS))]
        return np.array(found)


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; number signs such as a raised 2 are none."""
    return any(map(str.isalpha, text))


def ngrams(text: str) -> np.ndarray:
    """All runs of four bytes of the plain lower-case text, blanks at both ends."""
    b = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(PLAIN) + b" ", np.uint8).astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(f)) >> np.uint32(32 - SLOT_BITS) for f in FACTORS]


def _document_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            yield pd.DataFrame({"lang": lang, "gram": np.unique(ngrams(text)).astype("int64")})


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of each language in a batch as one row of 32-bit numbers."""
    for batch in batches:
        rows = [(lang, grams.to_numpy(np.uint32).tobytes()) for lang, grams in batch.groupby("lang")["gram"]]
        yield pd.DataFrame(rows, columns=["lang", "grams"])


def learn_filters(labelled: DataFrame, max_docs: int = 1500, min_share: float = 0.02) -> LanguageFilters:
    """Filters of the n-grams that at least ``min_share`` of a language's documents have.

    ``labelled`` needs text and lang; null ones are left out. About ``max_docs``
    different texts per language are read, chosen by a hash. Every language is
    learned; the filters take 2 MB for every 64 of them.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count")).orderBy(F.desc("count"), "lang").collect()
    filters = LanguageFilters([r["lang"] for r in sizes],
                              np.zeros(max(1, -(-len(sizes) // MASK_BITS)) << SLOT_BITS, np.uint64))
    if not sizes:
        return filters
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], max_docs / r["count"])])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(chance < share[F.col("lang")]).distinct()
    n_docs = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.create_map(*[F.lit(x) for k, n in n_docs.items() for x in (k, max(1.0, min_share * n))] or
                         [F.lit(""), F.lit(0.0)])
    # Each document adds its n-grams once, so 1 / min_share times a document's n-grams stay at most.
    common = (sample.mapInPandas(_document_ngrams, "lang string, gram long").groupBy("lang", "gram").count()
              .where(F.col("count") >= least[F.col("lang")]).select("lang", "gram")
              .mapInPandas(_packed, "lang string, grams binary").collect())
    number = {lang: i for i, lang in enumerate(filters.languages)}
    for r in common:
        i = number[r["lang"]]
        for at in slots(np.frombuffer(r["grams"], np.uint32)):
            filters.tables()[i // MASK_BITS][at] |= np.uint64(1 << i % MASK_BITS)
    return filters


def identify(text: str | None, filters: LanguageFilters, false_rates: np.ndarray) -> tuple[str, float]:
    """Language of one text and the share of its n-grams that the language explains."""
    if not filters.languages or text is None or not has_letter(text):
        return UNKNOWN, 0.0
    grams = ngrams(text)
    real = np.clip((filters.hits(grams) / max(1, len(grams)) - false_rates) / (1 - np.minimum(false_rates, 0.999)), 0, 1)
    best = int(np.argmax(real))
    return filters.languages[best], float(real[best])


def language_of(spark: SparkSession, text: str, filters: LanguageFilters) -> Column:
    """A struct (lang, score) for the text column ``text``; ``und`` and 0 for null
    texts and texts without letters. Equal scores go to the language with more
    labelled documents."""
    shared = spark.sparkContext.broadcast((filters, filters.false_rates()))  # 2 MB for 64 languages

    @F.pandas_udf("lang string, score double")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, *shared.value) for t in texts], columns=["lang", "score"])

    return found(F.col(text))


def held_out(doc_id: str) -> Column:
    """True for the fifth of the documents that learning never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels.

    One row per document: doc_id, held_out, lang_pred, score (0 to 1).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filters = learn_filters(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        language_of(spark, "text", filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def explained(text: str | None, filters: LanguageFilters, false_rates: np.ndarray) -> bool:
    """Whether some learned language has more n-grams of the text than chance would give
    it (by four standard deviations), or the text has letters but is too short to tell."""
    if text is None or not has_letter(text):
        return False
    grams = np.unique(ngrams(text))
    grams = grams[grams != BLANKS]
    chance = len(grams) * false_rates
    return len(grams) < LEAST_NGRAMS or bool((filters.hits(grams) > chance + 4 * np.sqrt(chance * (1 - false_rates))).any())


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents in a learned language. Null texts, texts without letters and texts
    that no learned language explains go. Where no document has a lang, all stay."""
    filters = learn_filters(docs)
    if not filters.languages:
        return docs
    shared = spark.sparkContext.broadcast((filters, filters.false_rates()))

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([explained(t, *shared.value) for t in texts], dtype=bool)

    return docs.where(known("text"))
