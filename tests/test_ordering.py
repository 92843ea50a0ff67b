"""The bucketed ordinal equals a direct rank, for any bucket granularity."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.operators.ordering import ordinal_within


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10_000)), min_size=1, max_size=60, unique=True),
       st.integers(1, 2_000))
def test_ordinal_within_matches_rank(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, v int")
    got = ordinal_within(df, ["g"], F.floor(F.col("v") / width), [F.col("v")]).toPandas()
    want = pd.DataFrame(rows, columns=["g", "v"])
    want["ordinal"] = want.groupby("g")["v"].rank(method="first").astype(int) - 1
    merged = got.merge(want, on=["g", "v"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["ordinal"] == merged["ordinal_want"]).all()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.booleans()), min_size=1, max_size=80),
       st.integers(1, 6))
def test_backfill_matches_a_cursor_over_backups(spark, rows, quota):
    """Keep every usable pick, then walk the backups in order until the quota is met."""
    from tessella.operators.curation import backfill

    seen, cand = set(), []
    for cls, key, usable in rows:
        if (cls, key) not in seen:
            seen.add((cls, key))
            cand.append((cls, f"{key:03d}", quota, usable))
    df = spark.createDataFrame(cand, "landmark_id long, id string, quota int, usable boolean")
    got = sorted((r["landmark_id"], r["id"], r["is_backup"], r["rank"])
                 for r in backfill(df, [F.col("id")], 6).collect())
    want = []
    for cls in sorted({c for c, *_ in cand}):
        ordered = sorted((i, u) for c, i, _, u in cand if c == cls)
        picks, backups = ordered[:quota], ordered[quota:]
        kept = [(i, False) for i, u in picks if u]
        cursor = iter(backups)
        while len(kept) < quota:
            nxt = next(cursor, None)
            if nxt is None:
                break
            if nxt[1]:
                kept.append((nxt[0], True))
        kept.sort()
        want += [(cls, i, b, rank) for rank, (i, b) in enumerate(kept, 1)]
    assert got == sorted(want)


def test_distributed_offsets_give_the_same_ordinals(spark, duck, monkeypatch):
    """With the bucket offsets computed as a distributed prefix sum, file order is unchanged."""
    from support import assert_same_as_sql, sf_dir
    from tessella.operators import ordering
    from tessella.plans import examples as XP

    monkeypatch.setattr(ordering, "DEFAULT_BUCKET_ROWS", 1)
    d = sf_dir("sf0.1")
    assert_same_as_sql(XP.shard_evenly_job(spark, d), duck, XP.SHARD_EVENLY_SQL, d)
    assert_same_as_sql(XP.rebalance_job(spark, d), duck, XP.REBALANCE_SQL, d)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 100_000), min_size=1, max_size=80, unique=True), st.integers(1, 5_000))
def test_ungrouped_ordinal_with_distributed_offsets(spark, values, width):
    from tessella.operators import ordering

    old = ordering.DEFAULT_BUCKET_ROWS
    ordering.DEFAULT_BUCKET_ROWS = 3
    try:
        df = spark.createDataFrame([(v,) for v in values], "v int")
        got = {r["v"]: r["ordinal"] for r in
               ordinal_within(df, [], F.floor(F.col("v") / width), [F.col("v")]).collect()}
    finally:
        ordering.DEFAULT_BUCKET_ROWS = old
    assert got == {v: i for i, v in enumerate(sorted(values))}
