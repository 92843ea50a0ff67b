"""Streaming jobs: restarting from a checkpoint neither loses nor repeats rows."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from support import sf_dir
from tessella.operators import fetches as FX
from tessella.operators.curation import clean_index
from tessella.sources.tables import FETCH_LOG_SCHEMA, INDEX_SCHEMA, read_table
from tessella.streaming import fetch_log as SF
from tessella.streaming import index as SI
from tessella.streaming import updates as SU

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def _attempt(aid, image, minutes, status, ctype="image/jpeg", late_minutes=1):
    at = T0 + dt.timedelta(minutes=minutes)
    # made-up attempt rows for the test
    return (aid, image, f"https://img.example/{image}.jpg", at, at + dt.timedelta(minutes=late_minutes),
            status, 200 if status.strip().lower() == "ok" else 404, ctype, 1000 + aid, 50)


def _land(spark, rows, folder, name, mtime):
    """Write ``rows`` as one Parquet file ``folder/name`` that lands at ``mtime``."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(rows, FETCH_LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    path = os.path.join(folder, name)
    with open(os.path.join(staging, part), "rb") as src, open(path, "wb") as dst:
        dst.write(src.read())
    os.utime(path, (mtime, mtime))


def test_outcomes_survive_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    first = [_attempt(1, "a", 0, "ok"), _attempt(2, "b", 5, "http_404"), _attempt(2, "b", 5, "http_404"),
             _attempt(3, "c", 7, "OK ", "text/html")]
    later = [_attempt(4, "b", 60, "ok"), _attempt(5, "a", 70, "timeout"),
             _attempt(6, "a", -30, "ok", late_minutes=200)]  # arrives late but is not the latest attempt
    now = time.time() - 100
    _land(spark, first, str(landing), "part-0.parquet", now)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SF.stream_fetch_outcomes(spark, str(landing), out, ckpt)
    _land(spark, later, str(landing), "part-1.parquet", now + 10)
    final = SF.stream_fetch_outcomes(spark, str(landing), out, ckpt)
    batch = FX.fetch_outcomes(spark.createDataFrame(first + later, FETCH_LOG_SCHEMA))
    cols = ["image_id", "attempts", "status", "last_attempted_at", "ever_ok", "usable"]
    assert sorted(map(tuple, final.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))
    got = {r["image_id"]: r for r in final.collect()}
    assert got["a"]["status"] == "timeout" and got["a"]["attempts"] == 3 and got["a"]["ever_ok"]
    assert got["b"]["usable"] and got["b"]["attempts"] == 2
    assert not got["c"]["usable"]


def test_ingest_appends_each_attempt_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = [_attempt(i, f"i{i % 3}", i, "ok" if i % 2 else " HTTP_500") for i in range(1, 9)]
    now = time.time() - 100
    _land(spark, rows[:5] + rows[:2], str(landing), "part-0.parquet", now)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SF.ingest_fetch_log(spark, str(landing), out, ckpt)
    _land(spark, rows[5:] + rows[5:6], str(landing), "part-1.parquet", now + 10)
    final = SF.ingest_fetch_log(spark, str(landing), out, ckpt)
    got = final.collect()
    assert sorted(r["attempt_id"] for r in got) == list(range(1, 9))
    assert {r["status"] for r in got} == {"ok", "http_500"}
    assert all(r["day"] == dt.date(2026, 2, 2) for r in got)


def test_round_merge_prefers_the_lowest_attempt_even_when_it_arrives_last(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = ("update_id long, run_id string, round int, shard int, attempt int, acc double, size long, "
              "tensor string, chunk int, values array<float>, sent_at timestamp")
    resent = [(10, "r", 0, 1, 2, 0.5, 10, "d/k", 0, [9.0, 9.0], T0)]
    originals = [(1, "r", 0, 0, 1, 0.5, 10, "d/k", 0, [1.0, 0.0], T0), (2, "r", 0, 1, 1, 0.5, 10, "d/k", 0,
                                                                        [0.0, 2.0], T0)]
    now = time.time() - 100
    for i, rows in enumerate([resent, originals]):
        folder = tmp_path / f"w{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))
        part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        target = landing / f"part-{i}.parquet"
        target.write_bytes((folder / part).read_bytes())
        os.utime(target, (now + i, now + i))
    merged = SU.stream_round_merge(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ckpt")).collect()
    assert len(merged) == 1
    assert merged[0]["n_shards"] == 2 and merged[0]["values"] == [0.5, 1.0]


def test_a_class_has_one_file_however_many_index_files_landed(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for n in range(3):
        # made-up index rows for the test; the first pair is listed again in every file
        rows = spark.createDataFrame([("first", f"https://img.example/{9 - n}", 7), (f"own-{n}", None, 7)],
                                     "id string, url string, landmark_id bigint")
        rows.select(INDEX_SCHEMA.names).coalesce(1).write.mode("append").parquet(landing)

    def ingest():
        return sorted(map(tuple, SI.stream_index_ingest(spark, landing, str(tmp_path / "out"), str(tmp_path / "state")).collect()))

    want = [(7, "first", "https://img.example/7"), (7, "own-0", None), (7, "own-1", None), (7, "own-2", None)]
    assert ingest() == want
    assert len(list((tmp_path / "out" / "index").rglob("landmark_id=7/*.parquet"))) == 1
    assert ingest() == want


def test_class_fill_cleans_the_index_once(spark, tmp_path):
    log = read_table(spark, sf_dir("sf0.001"), "fetch_log").limit(50)
    log.coalesce(1).write.parquet(f"{tmp_path}/landed")
    index = read_table(spark, sf_dir("sf0.001"), "image_index")
    fill = SF.stream_class_fill(spark, f"{tmp_path}/landed", index, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert fill.agg(F.sum("attempted")).first()[0] > 0
    kept = spark.read.parquet(f"{tmp_path}/out/index")
    assert kept.count() == clean_index(index).count()
