"""Tables written with one folder per class."""

import pytest
from pyspark.sql import functions as F

from tessella.sources import sinks


def test_class_folders_are_written_by_tasks_and_appear_whole(spark, tmp_path):
    rows = [(f"{k:04d}", None if k % 5 else f"u{k}", None if k % 97 == 0 else k % 40) for k in range(2000)]
    df = spark.createDataFrame(rows, "id string, url string, landmark_id bigint")
    path = str(tmp_path / "index")
    sinks.write_folders(df, path, "landmark_id")
    (version,) = (tmp_path / "index").iterdir()
    assert {f.name for f in version.iterdir() if f.is_dir()} == {
        f"landmark_id={k}" for k in [*range(40), "__HIVE_DEFAULT_PARTITION__"]}
    assert sorted(sinks.read_latest(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)
    # no rows: a version without folders; a failed task: no version at all
    sinks.write_folders(df.limit(0), str(tmp_path / "none"), "landmark_id")
    assert [f.name for f in (tmp_path / "none").glob("version=*/*")] == ["_SUCCESS"]
    broken = df.withColumn("url", F.when(F.col("id") == "1999", F.raise_error(F.lit("stop"))).otherwise(F.col("url")))
    with pytest.raises(Exception, match="stop"):
        sinks.write_folders(broken, str(tmp_path / "failed"), "landmark_id")
    assert not list(tmp_path.glob("failed/version=*"))
