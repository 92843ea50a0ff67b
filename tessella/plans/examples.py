"""Jobs over the tensor-file rows: checking, pairing, loading, shuffling and sharding examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, duck_seeded_hash
from ..operators import examples as E
from ..operators import sharding as SH
from ..session import job_path
from ..sources.sinks import write_table
from ..sources.tables import read_table

N_SHARDS = 8

# --- SQL building blocks (DuckDB) -------------------------------------------------------------
_RE = r"'^([xy])_([A-Za-z]+)_(.+)\.npy$'"
PAIRS_CTE = (
    f"xr as (select *, regexp_extract(file, {_RE}, 2) as split, regexp_extract(file, {_RE}, 3) as n "
    f"from feature_rows where regexp_extract(file, {_RE}, 1) = 'x' "
    "qualify row_number() over (partition by file, row_idx) = 1), "
    f"yr as (select *, regexp_extract(file, {_RE}, 2) as split, regexp_extract(file, {_RE}, 3) as n "
    f"from label_rows where regexp_extract(file, {_RE}, 1) = 'y' "
    "qualify row_number() over (partition by file, row_idx) = 1), "
    "pairs as (select xr.file as source, yr.file as y_file, split, n, row_idx, xr.values, xr.shape, yr.one_hot "
    "from xr join yr using (split, n, row_idx))")
LABEL_SQL = "cast(list_position(one_hot, cast(1.0 as float)) - 1 as integer)"
VALID_CTE = (
    f"{PAIRS_CTE}, valid as (select source, row_idx, split, {LABEL_SQL} as label, values as features from pairs "
    "where list_position(one_hot, cast(1.0 as float)) is not null and shape = [4, 4, 3] and len(values) = 48 "
    "and not list_bool_or(list_transform(values, lambda v: isnan(v))))")
TRAIN_CTE = f"{VALID_CTE}, tr as (select * from valid where split = 'train')"


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "label_rows")


def valid_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid train examples of a data folder: source, row_idx, split, label, features."""
    x, y = _tables(spark, data_dir)
    return E.valid_examples(x, y, "train")


# --- tensor_file_check ----------------------------------------------------------------------------
def tensor_file_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of x and y files: row counts, unpaired rows and problem rows."""
    return E.tensor_file_check(*_tables(spark, data_dir))


TENSOR_FILE_CHECK_SQL = (
    f"with {PAIRS_CTE}, "
    "xc as (select split, n, count(*) as x_rows from xr group by 1, 2), "
    "yc as (select split, n, count(*) as y_rows from yr group by 1, 2), "
    "pc as (select split, n, count(*) as paired, "
    "count(*) filter (where list_bool_or(list_transform(values, lambda v: isnan(v)))) as nan_rows, "
    "count(*) filter (where not (shape = [4, 4, 3] and len(values) = 48)) as bad_shape_rows, "
    "count(*) filter (where len(list_filter(one_hot, lambda v: v = 1.0)) = 0) as no_label_rows, "
    "count(*) filter (where len(list_filter(one_hot, lambda v: v = 1.0)) >= 2) as multi_label_rows "
    "from pairs group by 1, 2) "
    "select split, n, coalesce(x_rows, 0) as x_rows, coalesce(y_rows, 0) as y_rows, "
    "coalesce(paired, 0) as paired, coalesce(nan_rows, 0) as nan_rows, coalesce(bad_shape_rows, 0) as "
    "bad_shape_rows, coalesce(no_label_rows, 0) as no_label_rows, coalesce(multi_label_rows, 0) as "
    "multi_label_rows from xc full join yc using (split, n) left join pc using (split, n)")


# --- pair_examples ---------------------------------------------------------------------------------
def pair_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows present in both files of a pair, by file and position."""
    return E.pair_examples(*_tables(spark, data_dir))


PAIR_EXAMPLES_SQL = f"with {PAIRS_CTE} select source as x_file, y_file, row_idx from pairs"


# --- decode_one_hot --------------------------------------------------------------------------------
def decode_one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class number of every one-hot row (first 1), with the count of 1s."""
    return E.decode_one_hot(read_table(spark, data_dir, "label_rows"))


DECODE_ONE_HOT_SQL = (
    f"select file, row_idx, {LABEL_SQL} as label, cast(len(list_filter(one_hot, lambda v: v = 1.0)) as integer) "
    "as n_ones from label_rows")


# --- dataset_shape ----------------------------------------------------------------------------------
def dataset_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired examples per split and tensor shape."""
    return E.dataset_shape(*_tables(spark, data_dir))


DATASET_SHAPE_SQL = (
    f"with {PAIRS_CTE} select split, shape, cast(max(len(values)) as integer) as n_values, "
    "cast(max(len(one_hot)) as integer) as label_width, count(*) as n from pairs group by split, shape")


# --- load_examples -----------------------------------------------------------------------------------
def load_examples(features: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write valid examples partitioned by split and quarantined pairs with their reason."""
    checked = E.checked_pairs(features, labels)
    write_table(checked.filter(F.col("reason").isNotNull())
                .select("split", "source", "row_idx", "reason"), f"{out_dir}/quarantine")
    valid = checked.filter(F.col("reason").isNull()).select(
        "split", "source", "row_idx", "label", F.col("values").alias("features"))
    return write_table(valid, f"{out_dir}/examples", partition_by=["split"])


def load_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair tensor rows, decode labels, quarantine malformed rows and write the example table."""
    return load_examples(*_tables(spark, data_dir), job_path(spark, data_dir, "load_examples"))


LOAD_EXAMPLES_SQL = f"with {VALID_CTE} select split, source, row_idx, label, features from valid"


# --- shuffle_rows ----------------------------------------------------------------------------------
def shuffle_rows_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid train examples in a seeded random order (ordinal 0..N-1)."""
    return SH.shuffle_ordinal(valid_train(spark, data_dir), seed).select("source", "row_idx", "label", "ordinal")


SHUFFLE_KEY_SQL = "source || ':' || cast(row_idx as varchar)"
SHUFFLE_ROWS_SQL = (
    f"with {TRAIN_CTE} select source, row_idx, label, row_number() over (order by "
    f"{duck_seeded_hash('shuffle', SHUFFLE_KEY_SQL)}, source, row_idx) - 1 as ordinal from tr")


# --- shard_by_label ---------------------------------------------------------------------------------
def shard_by_label_job(spark: SparkSession, data_dir: str, n: int = N_SHARDS) -> DataFrame:
    """Valid train examples sharded by label modulo n."""
    return SH.shard_by_label(valid_train(spark, data_dir), n).select("source", "row_idx", "label", "shard")


SHARD_BY_LABEL_SQL = f"with {TRAIN_CTE} select source, row_idx, label, cast(label % 8 as integer) as shard from tr"


# --- shard_evenly -----------------------------------------------------------------------------------
def shard_evenly_job(spark: SparkSession, data_dir: str, n: int = N_SHARDS) -> DataFrame:
    """Valid train examples cut in file order into n consecutive near-equal shards."""
    ex = valid_train(spark, data_dir)
    return SH.shard_evenly(SH.file_ordinal(ex), n).select("source", "row_idx", "label", "shard")


SHARD_EVENLY_SQL = (
    f"with {TRAIN_CTE}, o as (select *, row_number() over (order by source, row_idx) - 1 as i, "
    "count(*) over () as total from tr) "
    "select source, row_idx, label, cast((i * 8) // total as integer) as shard from o")


# --- rebalance ---------------------------------------------------------------------------------------
def rebalance_job(spark: SparkSession, data_dir: str, num_workers: int = N_SHARDS) -> DataFrame:
    """Valid train examples dealt round robin over workers in file order."""
    ex = valid_train(spark, data_dir)
    return SH.rebalance(SH.file_ordinal(ex), num_workers).select("source", "row_idx", "shard")


REBALANCE_SQL = (
    f"with {TRAIN_CTE} select source, row_idx, "
    "cast((row_number() over (order by source, row_idx) - 1) % 8 as integer) as shard from tr")


# --- shard_profile -----------------------------------------------------------------------------------
def shard_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples per label in each label shard, with each label's share of its shard."""
    return SH.shard_profile(SH.shard_by_label(valid_train(spark, data_dir), N_SHARDS))


SHARD_PROFILE_SQL = (
    f"with {TRAIN_CTE}, s as (select cast(label % 8 as integer) as shard, label, count(*) as n from tr group by 1, 2) "
    "select shard, label, n, cast(n as double) / sum(n) over (partition by shard) as share, "
    "cast(sum(n) over (partition by shard) as bigint) as shard_size from s")


# --- validation_split --------------------------------------------------------------------------------
def validation_split_job(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """The last tenth of each label shard, in file order, held out for validation."""
    sharded = SH.shard_by_label(valid_train(spark, data_dir), N_SHARDS)
    return SH.validation_split(sharded, fraction).select("source", "row_idx", "shard", "role")


VALIDATION_SPLIT_SQL = (
    f"with {TRAIN_CTE}, s as (select *, cast(label % 8 as integer) as shard from tr), "
    "k as (select *, row_number() over (partition by shard order by source, row_idx) as k, "
    "count(*) over (partition by shard) as n from s) "
    "select source, row_idx, shard, case when k <= floor(n * cast(0.9 as double)) then 'train' "
    "else 'validation' end as role from k")


# --- assign_batches -----------------------------------------------------------------------------------
def assign_batches_job(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Consecutive mini-batches of each label shard in file order; the last may be short."""
    sharded = SH.shard_by_label(valid_train(spark, data_dir), N_SHARDS)
    return SH.assign_batches(sharded, batch_size).select("source", "row_idx", "shard", "batch")


ASSIGN_BATCHES_SQL = (
    f"with {TRAIN_CTE}, s as (select *, cast(label % 8 as integer) as shard from tr) "
    "select source, row_idx, shard, cast((row_number() over (partition by shard order by source, row_idx) - 1) "
    "// 32 as integer) as batch from s")


# --- trainable_shards --------------------------------------------------------------------------------
def trainable_shards_job(spark: SparkSession, data_dir: str, batch_size: int = 128) -> DataFrame:
    """Label shards and whether each holds more examples than one batch."""
    return SH.trainable_shards(SH.shard_by_label(valid_train(spark, data_dir), N_SHARDS), batch_size)


TRAINABLE_SHARDS_SQL = (
    f"with {TRAIN_CTE} select cast(label % 8 as integer) as shard, count(*) as size, count(*) > 128 as trains "
    "from tr group by 1")


# --- shard_examples --------------------------------------------------------------------------------------
def shard_examples(examples: DataFrame, out_dir: str, mode: str = "label", n: int = N_SHARDS,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign shards by label or evenly after a seeded shuffle; persist partitioned by shard."""
    if mode == "label":
        sharded = SH.shard_by_label(examples, n)
    elif mode == "even":
        total = examples.count()
        sharded = SH.shard_evenly(SH.shuffle_ordinal(examples, seed, total=total), n, total=total)
    else:
        raise ValueError(f"unknown sharding mode {mode!r}; use 'label' or 'even'")
    cols = [c for c in examples.columns] + ["shard"]
    stored = write_table(sharded.select(*cols), f"{out_dir}/examples", partition_by=["shard"])
    write_table(stored.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/report")
    return stored


def shard_examples_job(spark: SparkSession, data_dir: str, mode: str = "label") -> DataFrame:
    """Every valid train example assigned to one of 8 shards and stored partitioned by shard."""
    ex = valid_train(spark, data_dir).select("source", "row_idx", "label")
    return shard_examples(ex, job_path(spark, data_dir, "shard_examples", mode), mode).select(
        "source", "row_idx", "label", "shard")


SHARD_EXAMPLES_SQL = SHARD_BY_LABEL_SQL


# --- shard_examples_even ---------------------------------------------------------------------------------
def shard_examples_even_job(spark: SparkSession, data_dir: str, n: int = N_SHARDS,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffle the valid train examples and cut them into shards of near-equal size, each a fair mix of classes.

    The order is that of the MD5 digests of '<seed>:shuffle:<source>:<row_idx>', so labels have no say in it.
    The sharded set is stored partitioned by shard.
    """
    path = job_path(spark, data_dir, "shard_examples_even")
    examples = write_table(valid_train(spark, data_dir).select("source", "row_idx", "label"), f"{path}/valid")
    total = examples.count()
    sharded = SH.shard_evenly(SH.shuffle_ordinal(examples, seed, total=total), n, total=total)
    return write_table(sharded.select("source", "row_idx", "label", "ordinal", "shard"), f"{path}/examples",
                       partition_by=["shard"])


SHARD_EXAMPLES_EVEN_SQL = (
    f"with {TRAIN_CTE}, o as (select source, row_idx, label, row_number() over (order by "
    f"md5('{DEFAULT_SEED}:shuffle:' || {SHUFFLE_KEY_SQL}), source, row_idx) - 1 as ordinal, count(*) over () as total "
    f"from tr) select source, row_idx, label, ordinal, cast((ordinal * {N_SHARDS}) // total as integer) as shard from o")


# --- shard_label_skew ----------------------------------------------------------------------------------
def shard_label_skew_job(spark: SparkSession, data_dir: str, n: int = N_SHARDS) -> DataFrame:
    """How non-identically distributed label shards and unshuffled even shards are."""
    ex = valid_train(spark, data_dir)
    by_label = SH.label_skew(SH.shard_by_label(ex, n)).withColumn("mode", F.lit("label"))
    even = SH.label_skew(SH.shard_evenly(SH.file_ordinal(ex), n)).withColumn("mode", F.lit("even"))
    cols = ["mode", "shard", "n", "labels", "top_share"]
    return by_label.select(*cols).unionByName(even.select(*cols))


SHARD_LABEL_SKEW_SQL = (
    f"with {TRAIN_CTE}, o as (select *, row_number() over (order by source, row_idx) - 1 as i, "
    "count(*) over () as total from tr), "
    "s as (select 'label' as mode, cast(label % 8 as integer) as shard, label from o union all "
    "select 'even', cast((i * 8) // total as integer), label from o), "
    "c as (select mode, shard, label, count(*) as c from s group by 1, 2, 3) "
    "select mode, shard, sum(c) as n, cast(count(*) as integer) as labels, "
    "cast(max(c) as double) / sum(c) as top_share from c group by 1, 2")


# --- tensor_files_roundtrip ---------------------------------------------------------------------------
def tensor_files_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each x file's [4, 4, 3] rows as a dense ``.npy`` and read the files back.

    Output: file, row_idx (position in the written file), values, shape - the rows as
    the tensor-file reader sees them, which must equal the rows that were written.
    """
    from ..sources.tensors import read_tensor_files, write_tensor_files

    x = E.x_rows(read_table(spark, data_dir, "feature_rows"))
    dense = x.filter(E.good_shape(F.col("shape"), F.col("values")))
    out = job_path(spark, data_dir, "tensor_files_roundtrip", "files")
    written, folder = write_tensor_files(dense.select("file", "row_idx", "values", "shape"), out)
    written.collect()
    return read_tensor_files(spark, folder)


TENSOR_FILES_ROUNDTRIP_SQL = (
    f"select file, row_number() over (partition by file order by row_idx) - 1 as row_idx, values, shape "
    f"from (select * from feature_rows where regexp_extract(file, {_RE}, 1) = 'x' "
    "qualify row_number() over (partition by file, row_idx) = 1) where shape = [4, 4, 3] and len(values) = 48")
