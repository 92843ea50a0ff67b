"""A modified Kneser-Ney model over the characters of a corpus, fitted by joins over its distinct n-grams.

An n-gram of five characters is one 60-bit number.  Characters below U+1000 (Latin, Greek, Cyrillic, Hebrew,
Arabic, the Indic scripts, Thai) keep their own 12 bits; those above are hashed into them.  So contexts and shorter
n-grams follow by shifts, each has at most 4,096 continuations, and no key of a join is hot, whatever the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import land

ORDER = 5
BITS = 12
CLASSES = 1 << BITS
START = 10  # a text starts as if after line ends


def ngram_codes(text: str) -> np.ndarray:
    """The packed n-gram that ends at each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(len(points) + ORDER - 1, START, np.int64)
    classes[ORDER - 1:] = (points ^ (points >> np.uint32(BITS))) & np.uint32(CLASSES - 1)
    n = len(points)
    codes = classes[:n].copy()
    for k in range(1, ORDER):
        codes <<= BITS
        codes |= classes[k:k + n]
    return codes


def _discounts(counts: DataFrame) -> DataFrame:
    """(language, half, d1, d2, d3): what counts of 1, 2 and 3 or more lose, from the counts of counts."""
    n1, n2, n3, n4 = (F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    known = (n1 > 0) & (n2 > 0) & (n3 > 0)
    return counts.groupBy("language", "half").agg(*(
        F.when(known, F.greatest(F.lit(0.05), F.least(F.lit(float(k)), d))).otherwise(0.5).alias(f"d{k}")
        for k, d in enumerate(raw, 1)))


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << BITS * order) - 1))


def fit(counts: DataFrame) -> DataFrame:
    """(language, half, gram, nats, uses) from (language, half, gram, n, uses).

    ``n`` counts an n-gram in the texts that the model of a half learns from, and may be 0; ``nats`` is the surprise
    of its last character there.  Shorter n-grams count the characters that they follow.  A model that learnt nothing
    gives every character the same probability.
    """
    orders = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        orders[k] = land(orders[k + 1].groupBy("language", "half", _suffix(F.col("gram"), k).alias("gram"))
                         .agg(F.count_if(F.col("n") > 0).alias("n")), f"ngrams-{k}")
    shorter = None
    for k in range(1, ORDER + 1):
        context = Window.partitionBy("language", "half", F.shiftright("gram", BITS))
        off = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = (orders[k].join(_discounts(orders[k]), ["language", "half"]).withColumn("off", off)
                .withColumn("total", F.sum("n").over(context)).withColumn("left", F.sum("off").over(context)))
        if shorter is None:
            rows = rows.withColumn("below", F.lit(1 / CLASSES))
        else:
            rows = rows.withColumn("suffix", _suffix(F.col("gram"), k - 1)).join(shorter, ["language", "half", "suffix"])
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("off") + F.col("left") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        if k == ORDER:
            return rows.select("language", "half", "gram", (-F.log(p)).alias("nats"), "uses")
        shorter = land(rows.select("language", "half", F.col("gram").alias("suffix"), p.alias("below")), f"probabilities-{k}")
