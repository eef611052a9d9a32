"""A modified Kneser-Ney model of character trigrams for each language, as a table that grows with its texts.

Characters count as they are, so every script has its own trigrams. Counts and probabilities are Spark
tables with a row for each trigram; no task holds a whole model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.scratch import Scratch

#: Bits of a character in a trigram's code.
BITS = 21


def trigrams(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Trigram codes of texts that lie end to end, one for each character.

    A text's first characters follow two line feeds, not the text before it.
    """
    last = points.astype(np.int64)
    before = np.zeros((2, len(last)), dtype=np.int64)
    before[0, 1:] = last[:-1]
    before[1, 2:] = last[:-2]
    before[:, text_starts] = 10
    second = text_starts + 1
    before[1, second[second < len(last)]] = 10
    return (before[1] << 2 * BITS) | (before[0] << BITS) | last


def _tail(gram: str, characters: int) -> Column:
    return F.col(gram).bitwiseAND((1 << characters * BITS) - 1)


def _discounted(counts: DataFrame, gram: str) -> DataFrame:
    """Adds ``own``, the discounted share of a gram's last character after those before it, and ``weight``, what is left for shorter grams."""
    n1, n2, n3, n4 = (F.col(f"n{i}") for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    known = (n1 > 0) & (n2 > 0) & (n3 > 0)
    cut = lambda value, most, usual: F.when(known, F.least(F.greatest(value, F.lit(0.05)), F.lit(most))).otherwise(usual)
    discounts = (
        counts.groupBy("model")
        .agg(*(F.count_if(F.col("n") == i).cast("double").alias(f"n{i}") for i in range(1, 5)))
        .select("model", cut(1 - 2 * y * n2 / n1, 0.95, 0.5).alias("d1"), cut(2 - 3 * y * n3 / n2, 1.95, 0.75).alias("d2"), cut(3 - 4 * y * n4 / n3, 2.95, 0.9).alias("d3"))
    )
    context = Window.partitionBy("model", F.shiftright(gram, BITS))
    less = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    return (
        counts.join(F.broadcast(discounts), "model")  # a row for each language
        .withColumn("less", less)
        .withColumn("total", F.sum("n").over(context))
        .withColumn("weight", F.when(F.col("total") > 0, F.sum("less").over(context) / F.greatest("total", F.lit(1))).otherwise(1.0))
        .withColumn("own", (F.col("n") - F.col("less")) / F.greatest("total", F.lit(1)))
        .drop("d1", "d2", "d3", "less", "total")
    )


def log_probabilities(scratch: Scratch, counts: DataFrame) -> DataFrame:
    """``model, gram, log`` for each row of ``model, gram, n``; grams with an ``n`` of 0 get what shorter ones leave them."""
    pairs = scratch.keep(counts.groupBy("model", _tail("gram", 2).alias("pair")).agg(F.count_if(F.col("n") > 0).alias("n")), "pairs")
    singles = pairs.groupBy("model", _tail("pair", 1).alias("single")).agg(F.count_if(F.col("n") > 0).alias("n"))
    sums = singles.groupBy("model").agg((F.sum("n") + 0.5 * F.count("*")).alias("total"))
    singles = singles.join(F.broadcast(sums), "model").select("model", "single", ((F.col("n") + 0.5) / F.col("total")).alias("shorter"))
    chance = F.col("own") + F.col("weight") * F.col("shorter")
    pairs = _discounted(pairs, "pair").withColumn("single", _tail("pair", 1)).join(singles, ["model", "single"]).select("model", "pair", chance.alias("shorter"))
    return _discounted(counts, "gram").withColumn("pair", _tail("gram", 2)).join(pairs, ["model", "pair"]).select("model", "gram", F.log(chance).alias("log"))
