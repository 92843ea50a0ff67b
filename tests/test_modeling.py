"""Scoring jobs against SQL restating the model's arithmetic; training laws on the tables."""

import math

import pytest

from support import assert_same_as_sql, sf_dir
from tessella.plans import modeling as MP

CASES = [
    (MP.featurize_job, MP.FEATURIZE_SQL),
    (MP.predict_job, MP.PREDICT_SQL),
    (MP.predict_classes_job, MP.PREDICT_CLASSES_SQL),
    (MP.top_k_predictions_job, MP.TOP_K_PREDICTIONS_SQL),
    (MP.evaluate_model_job, MP.EVALUATE_MODEL_SQL),
    (MP.per_class_accuracy_job, MP.PER_CLASS_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, duck, job, sql, sf):
    d = sf_dir(sf)
    assert_same_as_sql(job(spark, d), duck, sql, d)


def test_probabilities_sum_to_one(spark):
    for r in MP.predict_job(spark, sf_dir("sf0.01")).collect():
        assert math.isclose(sum(r["probs"]), 1.0, rel_tol=1e-9)
        assert len(r["probs"]) == 1066
