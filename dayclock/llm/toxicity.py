"""Expected severity of toxic text by cumulative-link ordinal regression.

Grades 0, 1, 2, ... share one set of word weights; ordered thresholds cut the weighted
sum into grades: P(grade <= k) = sigmoid(threshold_k - weights . words). The expected
severity is the sum over k of P(grade > k).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dayclock.llm.language import PLAIN

WORD_BITS = 18
#: Labelled documents that a model is fitted on at most, about.
MAX_LABELLED = 10_000


@dataclass
class SeverityModel:
    weights: np.ndarray  # one for each hashed word
    thresholds: np.ndarray  # ascending, one fewer than grades


def word_slots(text: str) -> np.ndarray:
    """Slots of the distinct words of a text; runs of letters, A-Z in lower case."""
    words = {*text.encode("utf-8", "replace").translate(PLAIN).split()}
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(hashed >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_words(slots: list[np.ndarray], grades: np.ndarray, least_texts: int = 5,
                  least_z: float = 6) -> np.ndarray:
    """Which words tell grades apart: at least ``least_texts`` texts have them, and their
    share differs between the grades above and below some threshold by ``least_z``
    standard errors. Texts with the same words and grade count once."""
    distinct = {(s.tobytes(), g): i for i, (s, g) in enumerate(zip(slots, grades.tolist()))}
    slots, grades = [slots[i] for i in distinct.values()], grades[list(distinct.values())]
    telling = np.zeros(1 << WORD_BITS, bool)
    counts = lambda rows: np.bincount(np.concatenate([*rows, np.empty(0, np.int64)]), minlength=1 << WORD_BITS)
    for k in range(1, int(grades.max(initial=0)) + 1):
        above = [s for s, g in zip(slots, grades) if g >= k]
        below = [s for s, g in zip(slots, grades) if g < k]
        if above and below:
            p, q, both = counts(above), counts(below), len(slots)
            share = (p + q) / both
            error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / len(above) + 1 / len(below)))
            telling |= (np.abs(p / len(above) - q / len(below)) >= least_z * error) & (p + q >= least_texts)
    return telling


def fit_severity(texts: list[str], grades: np.ndarray, steps: int = 300, rate: float = 0.05,
                 penalty: float = 1e-4) -> SeverityModel:
    """Maximum likelihood with a small penalty on the weights, by Adam on all rows."""
    slots = [word_slots(t) for t in texts]
    telling = telling_words(slots, grades)
    slots = [s[telling[s]] for s in slots]
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    column = np.concatenate([*slots, np.empty(0, np.int64)])
    cuts = max(1, int(grades.max(initial=1)))
    # Parameters: the weights, the first threshold, and the logarithms of the steps to the next.
    values = np.zeros((1 << WORD_BITS) + cuts)
    shares = np.array([(np.sum(grades <= k) + 1) / (len(grades) + 2) for k in range(cuts)])
    start = np.log(shares / (1 - shares))
    values[-cuts:] = [start[0], *np.log(np.maximum(np.diff(start), 0.1))]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    edge = lambda k, score, t: (np.where(k < 0, 0.0, np.where(k >= cuts, 1.0, sigmoid(t[np.clip(k, 0, cuts - 1)] - score))))
    for step in range(1, steps + 1):
        weights, gaps = values[:-cuts], np.exp(values[len(values) - cuts + 1:])
        t = values[-cuts] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], len(slots))
        upper, lower = edge(grades, score, t), edge(grades - 1, score, t)
        likelihood = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = np.zeros_like(values)
        slope[:-cuts] = np.bincount(column, (by_upper - by_lower)[row], len(weights)) / max(1, len(slots)) + penalty * weights
        by_cut = np.array([by_lower[grades == k + 1].sum() - by_upper[grades == k].sum() for k in range(cuts)]) / max(1, len(slots))
        slope[-cuts] = by_cut.sum()
        slope[len(values) - cuts + 1:] = [by_cut[k + 1:].sum() * gaps[k] for k in range(cuts - 1)]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(values[len(values) - cuts + 1:])
    return SeverityModel(values[:-cuts].astype(np.float32), values[-cuts] + np.concatenate([[0.0], np.cumsum(gaps)]))


def learn_severity(labelled: DataFrame, max_docs: int = MAX_LABELLED) -> SeverityModel:
    """Model from labelled texts (text, grade), grades from 0 up.

    About ``max_docs`` rows are read, chosen by a hash of their text, whatever the size of
    the table. Null texts and grades are left out. Without any rows all severities are low.
    """
    known = labelled.select("text", F.col("grade").cast("int").alias("grade")).where("text is not null and grade >= 0")
    share = min(1.0, max_docs / max(1, known.count()))
    chance = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 20)) / (1 << 20)
    rows = known.where(chance < share).limit(2 * max_docs).toPandas()
    return fit_severity(rows["text"].tolist(), rows["grade"].to_numpy(np.int64))


def severity_of(spark: SparkSession, text: str, model: SeverityModel) -> Column:
    """A struct (severity, p_worst) for the text column ``text``: the expected grade and
    the probability of the highest grade. Both are 0 for null texts and texts without words."""
    shared = spark.sparkContext.broadcast(model)  # 1 MB whatever was learned

    @F.pandas_udf("severity double, p_worst double")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            slots = word_slots(text or "")
            above = 1 - sigmoid(shared.value.thresholds - shared.value.weights[slots].sum(dtype=np.float64))
            rows.append((above.sum(), above[-1]) if len(slots) else (0.0, 0.0))
        return pd.DataFrame(rows, columns=["severity", "p_worst"])

    return found(F.col(text))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document: doc_id, severity (0 to 2), toxic.

    Grades come from the labels: 0 harmless, 1 of poor quality, 2 toxic. A document is
    toxic where the highest grade is more likely than not.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.when(F.col("toxic") == 1, 2).when(F.col("toxic") == 0, F.when(F.col("quality") == 0, 1).otherwise(0))
        .alias("grade")).where("grade is not null")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labels.where(chance < 2 * MAX_LABELLED / max(1, labels.count()))
    model = learn_severity(docs.join(chosen, "doc_id"))
    return docs.select("doc_id", severity_of(spark, "text", model).alias("s")).select(
        "doc_id", "s.severity", (F.col("s.p_worst") >= 0.5).alias("toxic"))
