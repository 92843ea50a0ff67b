"""Labelled examples from the rows of ``x_<split>_<n>.npy`` / ``y_<split>_<n>.npy`` tensor files.

Row r of an x file pairs with row r of the y file of the same split and number, so
pairing is an equi-join on (split, n, row_idx) - no order is assumed anywhere.  A
pair is a valid example when its one-hot vector holds a 1, its shape is [4, 4, 3]
with 48 values and no value is NaN; everything else is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TENSOR_FILE_RE = r"^([xy])_([A-Za-z]+)_(.+)\.npy$"
EXAMPLE_SHAPE = [4, 4, 3]
EXAMPLE_VALUES = 48


def with_file_parts(df: DataFrame, file_col: str = "file") -> DataFrame:
    """Add split and n parsed from x_<split>_<n>.npy / y_<split>_<n>.npy file names."""
    f = F.col(file_col)
    return (df.withColumn("split", F.regexp_extract(f, TENSOR_FILE_RE, 2))
              .withColumn("n", F.regexp_extract(f, TENSOR_FILE_RE, 3)))


def _rows_of(df: DataFrame, kind: str) -> DataFrame:
    """Rows of the files of one kind.  Repeats are dropped on the keys that pairing joins on: one exchange serves both."""
    rows = with_file_parts(df.filter(F.regexp_extract("file", TENSOR_FILE_RE, 1) == kind))
    return rows.dropDuplicates(["split", "n", "row_idx"])


def x_rows(features: DataFrame) -> DataFrame:
    """Feature rows of x files, one per (file, row_idx)."""
    return _rows_of(features, "x")


def y_rows(labels: DataFrame) -> DataFrame:
    """Label rows of y files, one per (file, row_idx)."""
    return _rows_of(labels, "y")


def first_one(one_hot: Column) -> Column:
    """0-based position of the first entry equal to 1, or null when there is none."""
    pos = F.array_position(one_hot, F.lit(1.0).cast("float"))
    return F.when(pos > 0, (pos - 1).cast("int"))


def count_ones(one_hot: Column) -> Column:
    """How many entries of a one-hot vector equal 1."""
    return F.size(F.filter(one_hot, lambda v: v == F.lit(1.0))).cast("int")


def has_nan(values: Column) -> Column:
    """Whether an array holds a NaN."""
    return F.exists(values, lambda v: F.isnan(v))


def good_shape(shape: Column, values: Column) -> Column:
    """Shape is [4, 4, 3] and the values hold 48 numbers."""
    return (shape == F.array(*[F.lit(s) for s in EXAMPLE_SHAPE])) & (F.size(values) == EXAMPLE_VALUES)


def decode_one_hot(labels: DataFrame) -> DataFrame:
    """file, row_idx, label (first 1, or null), n_ones."""
    return labels.select("file", "row_idx", first_one(F.col("one_hot")).alias("label"),
                         count_ones(F.col("one_hot")).alias("n_ones"))


def paired(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs present on both sides, with what is known of each side.

    split, n, row_idx; x_file, values, shape, n_values, bad_shape, nan; y_file, label, n_ones, label_width.
    Labels and problems are worked out before any exchange, so no one-hot vector is shuffled, and values only
    where they are asked for.
    """
    x = x_rows(features.select("file", "row_idx", "values", "shape", F.size("values").alias("n_values"),
                               (~good_shape(F.col("shape"), F.col("values"))).alias("bad_shape"),
                               has_nan(F.col("values")).alias("nan"))).withColumnRenamed("file", "x_file")
    y = y_rows(labels.select("file", "row_idx", first_one(F.col("one_hot")).alias("label"),
                             count_ones(F.col("one_hot")).alias("n_ones"),
                             F.size("one_hot").alias("label_width"))).withColumnRenamed("file", "y_file")
    return x.join(y, ["split", "n", "row_idx"])


def pair_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """x_file, y_file, row_idx of every row present in both files of a pair."""
    x = x_rows(features.select("file", "row_idx")).select("split", "n", F.col("file").alias("x_file"), "row_idx")
    y = y_rows(labels.select("file", "row_idx")).select("split", "n", F.col("file").alias("y_file"), "row_idx")
    return x.join(y, ["split", "n", "row_idx"]).select("x_file", "y_file", "row_idx")


def quarantine_reason() -> Column:
    """The first problem of a paired row, in the order no_label, bad_shape, nan; null if valid."""
    return (F.when(F.col("label").isNull(), F.lit("no_label"))
             .when(F.col("bad_shape"), F.lit("bad_shape"))
             .when(F.col("nan"), F.lit("nan")))


def checked_pairs(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Paired rows with ``reason`` (null when valid), ``label`` and ``source`` (the x file)."""
    return (paired(features, labels)
            .withColumn("reason", quarantine_reason())
            .withColumnRenamed("x_file", "source"))


def valid_examples(features: DataFrame, labels: DataFrame, split: str | None = None) -> DataFrame:
    """Valid examples: source, row_idx, split, label, features (the values, unchanged)."""
    x = features if split is None else features.filter(F.col("file").startswith(f"x_{split}_"))
    y = labels if split is None else labels.filter(F.col("file").startswith(f"y_{split}_"))
    rows = checked_pairs(x, y).filter(F.col("reason").isNull())
    if split is not None:
        rows = rows.filter(F.col("split") == split)
    return rows.select("source", "row_idx", "split", "label", F.col("values").alias("features"))


def dataset_shape(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Paired rows per (split, shape): n_values, label_width and n."""
    p = paired(features, labels)
    return (p.groupBy("split", "shape")
            .agg(F.max("n_values").cast("int").alias("n_values"),
                 F.max("label_width").cast("int").alias("label_width"),
                 F.count(F.lit(1)).alias("n")))


def tensor_file_check(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (split, n) pair of files: row counts, pairing, and problem rows among paired rows."""
    xc = x_rows(features.select("file", "row_idx")).groupBy("split", "n").agg(F.count(F.lit(1)).alias("x_rows"))
    yc = y_rows(labels.select("file", "row_idx")).groupBy("split", "n").agg(F.count(F.lit(1)).alias("y_rows"))
    p = paired(features, labels)
    pc = p.groupBy("split", "n").agg(
        F.count(F.lit(1)).alias("paired"),
        F.sum(F.col("nan").cast("long")).alias("nan_rows"),
        F.sum(F.col("bad_shape").cast("long")).alias("bad_shape_rows"),
        F.sum((F.col("n_ones") == 0).cast("long")).alias("no_label_rows"),
        F.sum((F.col("n_ones") >= 2).cast("long")).alias("multi_label_rows"))
    out = xc.join(yc, ["split", "n"], "full").join(pc, ["split", "n"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("split", "n", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in
                                      ("x_rows", "y_rows", "paired", "nan_rows", "bad_shape_rows",
                                       "no_label_rows", "multi_label_rows")])
