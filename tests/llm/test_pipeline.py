"""The corpus pipeline, stage by stage, over odd rows, and as a whole over an empty table."""

from collections import Counter

import corpus_pipeline as pipeline
from tessella.llm.common import fresh_folder
from tessella.llm.near_duplicates import near_duplicates


def test_line_stage_keeps_documents_without_repeats(spark, odd):
    left = pipeline.remove_repeated_lines(spark, odd, "")
    assert left.columns == odd.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert all(ids[k] == 1 for k in range(30))
    assert ids[100] == 1 and ids[101] == 0


def test_one_document_of_each_class_stays(spark, odd):
    left = pipeline.keep_one_of_each_class(spark, odd, "")
    assert left.columns == odd.columns
    classes = {r.class_id for r in near_duplicates(odd).collect()}
    assert Counter(r.doc_id for r in left.collect()) == Counter(classes)


def test_repeated_rows_leave_one(spark, odd):
    twice = odd.where("doc_id in (3, 4)")
    left = pipeline.keep_one_of_each_class(spark, twice.union(twice).union(odd.where("doc_id = 5")), "")
    assert Counter(r.doc_id for r in left.collect()) == {3: 1, 4: 1, 5: 1}


def test_mix_repeats_whole_documents(spark, odd):
    known = {tuple(r) for r in odd.collect()}
    mixed = Counter(tuple(r) for r in pipeline.mix_to_target_weights(spark, odd, "").collect())
    assert mixed and set(mixed) <= known


def test_empty_corpus_gives_no_tokens(spark, empty):
    folder = fresh_folder(spark, "empty")
    empty.write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).count() == 0
