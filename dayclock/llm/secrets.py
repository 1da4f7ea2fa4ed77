"""Find secrets in text: long tokens and assigned values, sorted out by a random forest.

Every run of 16 or more key-like characters is a candidate, and so is whatever stands
after a name like ``password`` and ``=`` or ``:``. Many of them are long words, checksums,
numbers and plain values. A forest trained on labelled findings tells them apart by length,
changes of character class, how much of it a dictionary covers, how much else reads like
words, path, and neighbours. The dictionary comes from the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = "[A-Za-z0-9+/_-]"
KEY = r"(?i:pass|pwd|secret|token|key|credential|auth(?!or))"
#: From the start of a key-like name to its value, without the quote that may open the value.
#: Names and blanks may have any length; each is read once, as no part of it is given back.
#: A word without a sign after it is no name, which is cheaper to see than what it means.
ASSIGNS = rf"(?<![\w.-])(?=[\w.-]++[\"'`\]]*+[ \t]*+[:=])(?=[\w.-]*?{KEY})[\w.-]++[\"'`\]]*+[ \t]*+[:=]{{1,2}}+>?[ \t]*+"
#: Where a value without quotes ends before the next blank: at closing marks or another parameter.
ENDS = r"[.,;:)\]}>\"'`]++(?:\s|$)|&\w++="
#: A run that is itself the name of a value.
NAMED = rf"{RUN}++=(?:{RUN}|[\"'`]\w)|[\w-]*?{KEY}[\w-]*+[\"'`]?[ \t]*+[:=]"
VALUE = "|".join([*(rf"{q}[^{q}\r\n]++(?={q})" for q in "\"'`"), rf"[\"'`]?+(?:(?!{ENDS})\S)++"])
CANDIDATE = "|".join([
    rf"{ASSIGNS}(?:{VALUE})",
    rf"(?<=\w=){RUN}{{8,}}+={{0,2}}",
    rf"(?<!{RUN})(?={RUN}{{16}})(?!{NAMED}){RUN}++={{0,2}}",
])
#: What comes before the value in a candidate that was found by its name.
LEADING = rf"^{ASSIGNS}[\"'`]?+(?=\S)"
#: Characters of text kept on either side of a candidate.
AROUND = 40
TRIPLE = r"(?=([a-z]{3}))"
#: A letter triple belongs to words if it makes up this share of all triples around candidates.
LEAST_SHARE = 1e-4
#: Words in the dictionary at most, the most common ones first.
MOST_WORDS = 10_000
#: A word of a candidate that may join several, as in ``userName``, ``user_name`` or ``USER-NAME``.
PART = "[A-Z]?[a-z]{2,}|[A-Z]{3,}"
NUMBERS = ["length", "changes", "digits", "covered", "wordlike", "assigned", "quoted"]
NAMES = ["word_before", "second_before", "folder"]


def candidates(docs: DataFrame) -> DataFrame:
    """All candidates of docs (doc_id, path, text): doc_id, path, nth (order in the text),
    candidate, before and after (up to 40 characters). Null texts have none."""
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    named = F.regexp_extract("found", LEADING, 0)
    return (docs.select("doc_id", "path", found.alias("found"), F.split("text", CANDIDATE).alias("gaps"))
            .where("size(found) > 0").select("doc_id", "path", "gaps", F.posexplode("found").alias("nth", "found"))
            .withColumn("name", named)
            .select("doc_id", "path", "nth", F.substr("found", F.length("name") + 1).alias("candidate"),
                    F.right(F.concat(F.get("gaps", F.col("nth")), "name"), F.lit(AROUND)).alias("before"),
                    F.left(F.get("gaps", F.col("nth") + 1), F.lit(AROUND)).alias("after")))


def word_triples(found: DataFrame) -> str:
    """For each of the 26^3 letter triples, 1 if it is common in the text around
    candidates, else 0."""
    counts = (found.select(F.explode(F.regexp_extract_all(F.lower("before"), F.lit(TRIPLE), F.lit(1))).alias("triple"))
              .groupBy("triple").count().collect())  # 26^3 rows at most
    least = LEAST_SHARE * sum(r["count"] for r in counts)
    common = {r["triple"] for r in counts if r["count"] >= least}
    letters = "abcdefghijklmnopqrstuvwxyz"
    return "".join("1" if a + b + c in common else "0" for a in letters for b in letters for c in letters)


def dictionary(texts: DataFrame) -> list[str]:
    """The most common words of three or more letters in ``texts`` (text), in lower case.
    Candidates are left out, so no secret becomes a word."""
    words = F.regexp_extract_all(F.lower(F.regexp_replace("text", CANDIDATE, " ")), F.lit("[a-z]{3,}"), F.lit(0))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(MOST_WORDS).collect()]


def covered_letters(words: list[str]) -> Column:
    """Letters of the candidate that belong to words of the dictionary."""
    listed = ", ".join(f"'{w}'" for w in ["", *words])  # only a-z; Spark looks them up in a hash set
    return F.expr(f"length(array_join(filter(regexp_extract_all(candidate, '{PART}', 0), w -> lower(w) in ({listed})), ''))")


def features(found: DataFrame, triples: str, words: list[str] | None = None) -> DataFrame:
    """Adds what the forest looks at."""
    candidate, length = F.col("candidate"), F.length("candidate")
    flags = F.split(F.lit(triples), "")
    letter = lambda t, i: F.ascii(F.substring(t, i, 1)) - 97
    known = lambda t: F.get(flags, letter(t, 1) * 676 + letter(t, 2) * 26 + letter(t, 3)) == "1"
    own = F.regexp_extract_all(F.lower(candidate), F.lit(TRIPLE), F.lit(1))
    before = F.regexp_extract_all(F.lower("before"), F.lit("[a-z_]+"), F.lit(0))
    word = lambda i: F.coalesce(F.get(before, F.size(before) - i), F.lit(""))
    return found.withColumns({
        "length": length.cast("double"),
        "changes": (F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1) / length,
        "digits": F.regexp_count(candidate, F.lit("[0-9]")) / length,
        "covered": covered_letters(words or []) / length,
        "wordlike": F.size(F.filter(own, known)) / length,
        "assigned": F.col("before").rlike(r"[=:]\s*[\"'`]?$").cast("double"),
        "quoted": F.col("after").rlike("^[\"'`]").cast("double"),
        "word_before": word(1),
        "second_before": word(2),
        "folder": F.lower(F.coalesce(F.regexp_extract("path", "^(.*/|[^/]+$)", 1), F.lit(""))),
    })


@dataclass
class SecretModel:
    triples: str
    words: list[str]
    forest: RandomForestClassificationModel | None  # None where there was nothing to learn from


HASHER = dict(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=1024)


def train(labelled: DataFrame, trees: int = 40, depth: int = 8) -> SecretModel:
    """A forest from labelled findings (doc_id, path, text, secret): texts with the secret
    they hold, or null. Every other candidate in them counts as a false positive. Without
    any candidate there is nothing to learn, and the model finds no secrets."""
    found = candidates(labelled).join(labelled.select("doc_id", "secret"), "doc_id")
    triples, words = word_triples(found), dictionary(labelled)
    rows = features(found, triples, words).withColumn(
        "label", F.coalesce(F.col("candidate") == F.col("secret"), F.lit(False)).cast("double"))
    if rows.isEmpty():
        return SecretModel(triples, words, None)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, subsamplingRate=0.7)
    return SecretModel(triples, words, forest.fit(FeatureHasher(**HASHER).transform(rows).select("features", "label")))


def scan(docs: DataFrame, model: SecretModel, least: float = 0.5) -> DataFrame:
    """Secrets in docs (doc_id, path, text): doc_id, nth (order among the candidates of
    the text), secret, score (at least ``least``). Repeated rows are reported each."""
    if model.forest is None:
        return candidates(docs).limit(0).select("doc_id", "nth", F.col("candidate").alias("secret"), F.lit(0.0).alias("score"))
    judged = model.forest.transform(FeatureHasher(**HASHER).transform(features(candidates(docs), model.triples, model.words)))
    score: Column = vector_to_array("probability")[1]
    return judged.select("doc_id", "nth", F.col("candidate").alias("secret"), score.alias("score")).where(F.col("score") >= least)
