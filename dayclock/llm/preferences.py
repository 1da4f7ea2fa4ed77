"""Format preference pairs for training: one prompt, two completions with masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"


def plain(text: Column) -> Column:
    """A text that can't be taken for a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), plain(turn["role"]), F.lit(CLOSE + "\n"))


def parts(turns: Column, trained_role: str) -> Column:
    """Rendered turns as pieces (text, train); only the trained role's own words train."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(plain(t["text"]), F.lit(END)).alias("text"),
                 F.coalesce(t["role"] == trained_role, F.lit(False)).alias("train")))))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair from turns (pair_id, chosen boolean, turn, role, text).

    Returns pair_id, n_common, prompt, chosen and rejected. The prompt holds the turns
    that both conversations begin with. Completions are arrays of pieces (text, train) in
    order; joined, they continue the prompt, and ``train`` masks what isn't the answer.

    Repeated rows count once. Null roles and texts are rendered empty, and equal each
    other. Rows whose ``chosen`` is null are left out. A missing or wholly common
    conversation has no pieces, as it says nothing about a preference.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda chosen: F.array_sort(F.collect_list(F.when(F.col("chosen") == chosen, turn)))
    pairs = (turns.select("pair_id", "chosen", "turn", "role", "text").where("chosen is not null").distinct()
             .groupBy("pair_id").agg(side(True).alias("c"), side(False).alias("r")))
    shorter = F.least(F.size("c"), F.size("r"))
    same = lambda i: (F.get("c", i)["role"].eqNullSafe(F.get("r", i)["role"])
                      & F.get("c", i)["text"].eqNullSafe(F.get("r", i)["text"]))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    common = F.coalesce(F.get(F.filter(places, lambda i: ~same(i)), F.lit(0)), shorter)
    rest = lambda name: parts(F.slice(name, F.col("n_common") + 1, F.greatest(F.size(name), F.lit(1))), trained_role)
    return pairs.withColumn("n_common", common).select(
        "pair_id", "n_common",
        F.array_join(F.transform(parts(F.slice("c", 1, F.col("n_common")), trained_role), lambda p: p["text"]), "")
        .alias("prompt"), rest("c").alias("chosen"), rest("r").alias("rejected"))
