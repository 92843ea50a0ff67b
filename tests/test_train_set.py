"""Train and test set builders: SQL statements of the result, and the rules the results obey."""

import pytest

from support import sf_dir


def test_even_shards_are_balanced_and_reproducible(spark):
    from tessella.plans import examples as XP

    d = sf_dir("sf0.1")
    a = sorted(tuple(r) for r in XP.shard_examples_job(spark, d, mode="even").collect())
    sizes = {}
    for r in a:
        sizes[r[3]] = sizes.get(r[3], 0) + 1
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    # a rerun replaces the stored set with the same rows
    b = sorted(tuple(r) for r in XP.shard_examples_job(spark, d, mode="even").collect())
    assert a == b
