"""Index curation jobs against their SQL statements of the same result."""

import pytest

from support import assert_same_as_sql, sf_dir
from tessella.plans import curation as P

CASES = [
    (P.ingest_image_index_job, P.INGEST_IMAGE_INDEX_SQL),
    (P.class_counts_job, P.CLASS_COUNTS_SQL),
    (P.eligible_classes_job, P.ELIGIBLE_CLASSES_SQL),
    (P.sample_classes_job, P.SAMPLE_CLASSES_SQL),
    (P.class_quota_job, P.CLASS_QUOTA_SQL),
    (P.rows_of_classes_job, P.ROWS_OF_CLASSES_SQL),
    (P.sample_per_class_job, P.SAMPLE_PER_CLASS_SQL),
    (P.backup_pool_job, P.BACKUP_POOL_SQL),
    (P.build_train_selection_job, P.BUILD_TRAIN_SELECTION_SQL),
    (P.image_target_paths_job, P.IMAGE_TARGET_PATHS_SQL),
    (P.conflicting_labels_job, P.CONFLICTING_LABELS_SQL),
    (P.index_quality_report_job, P.INDEX_QUALITY_REPORT_SQL),
    (P.url_hygiene_by_host_job, P.URL_HYGIENE_BY_HOST_SQL),
    (P.class_size_histogram_job, P.CLASS_SIZE_HISTOGRAM_SQL),
    (P.shared_urls_job, P.SHARED_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, duck, job, sql, sf):
    d = sf_dir(sf)
    assert_same_as_sql(job(spark, d), duck, sql, d)


def test_ingest_reads_csv_and_is_idempotent(spark, tmp_path):
    """A CSV index round-trips; re-ingesting the output gives the same rows."""
    from tessella.sources.index import read_index
    rows = [("a1", " http://x.example/1.jpg ", 7), ("a1", "http://x.example/0.jpg", 7), ("b2", "", 7),
            ("c3", "http://y.example/c.jpg", None), ("a1", "http://x.example/1.jpg", 8)]
    src = spark.createDataFrame(rows, "id string, url string, landmark_id bigint")
    src.write.option("header", True).csv(str(tmp_path / "csv"))
    index = read_index(spark, str(tmp_path / "csv"), "csv")
    out = P.ingest_image_index(index, str(tmp_path / "out1"))
    got = sorted(tuple(r) for r in out.select("landmark_id", "id", "url").collect())
    assert got == [(7, "a1", "http://x.example/0.jpg"), (7, "b2", None), (8, "a1", "http://x.example/1.jpg")]
    quarantined = spark.read.parquet(str(tmp_path / "out1" / "quarantine")).collect()
    assert [(r["id"], r["reason"]) for r in quarantined] == [("c3", "no_class")]
    again = P.ingest_image_index(out.select("id", "url", "landmark_id").unionByName(index),
                                 str(tmp_path / "out2"))
    assert sorted(tuple(r) for r in again.select("landmark_id", "id", "url").collect()) == got


def test_backup_positions_with_many_small_buckets(spark, duck, monkeypatch):
    """Splitting every class into many hash buckets (as for a huge class) gives the same positions."""
    from tessella.operators import curation as OC
    from tessella.operators import ordering

    original = ordering.adaptive_hash_bucket
    tiny_bucket = (lambda h, n, target_rows=4: original(h, n, 4))
    monkeypatch.setattr(OC, "adaptive_hash_bucket", tiny_bucket)
    d = sf_dir("sf0.1")
    assert_same_as_sql(P.backup_pool_job(spark, d), duck, P.BACKUP_POOL_SQL, d)
