"""Tensor-row jobs against SQL, plus partition-independence of the positional ones."""

import pytest

from support import assert_same_as_sql, sf_dir
from tessella.operators import ordering
from tessella.plans import examples as XP

CASES = [
    (XP.tensor_file_check_job, XP.TENSOR_FILE_CHECK_SQL),
    (XP.pair_examples_job, XP.PAIR_EXAMPLES_SQL),
    (XP.decode_one_hot_job, XP.DECODE_ONE_HOT_SQL),
    (XP.dataset_shape_job, XP.DATASET_SHAPE_SQL),
    (XP.load_examples_job, XP.LOAD_EXAMPLES_SQL),
    (XP.shuffle_rows_job, XP.SHUFFLE_ROWS_SQL),
    (XP.shard_by_label_job, XP.SHARD_BY_LABEL_SQL),
    (XP.shard_evenly_job, XP.SHARD_EVENLY_SQL),
    (XP.rebalance_job, XP.REBALANCE_SQL),
    (XP.shard_profile_job, XP.SHARD_PROFILE_SQL),
    (XP.validation_split_job, XP.VALIDATION_SPLIT_SQL),
    (XP.assign_batches_job, XP.ASSIGN_BATCHES_SQL),
    (XP.trainable_shards_job, XP.TRAINABLE_SHARDS_SQL),
    (XP.shard_examples_job, XP.SHARD_EXAMPLES_SQL),
    (XP.shard_examples_even_job, XP.SHARD_EXAMPLES_EVEN_SQL),
    (XP.shard_label_skew_job, XP.SHARD_LABEL_SKEW_SQL),
    (XP.tensor_files_roundtrip_job, XP.TENSOR_FILES_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, duck, job, sql, sf):
    d = sf_dir(sf)
    assert_same_as_sql(job(spark, d), duck, sql, d)


def test_small_buckets_give_the_same_shuffle(spark, duck, monkeypatch):
    """Many tiny hash buckets (as on a large input) give the same permutation as one bucket."""
    d = sf_dir("sf0.1")
    monkeypatch.setattr(ordering, "DEFAULT_BUCKET_ROWS", 16)
    from tessella.operators import sharding
    monkeypatch.setattr(sharding, "hash_bucket",
                        lambda h, n, target_rows=16: ordering.hash_bucket(h, n, 16))
    assert_same_as_sql(XP.shuffle_rows_job(spark, d), duck, XP.SHUFFLE_ROWS_SQL, d)
