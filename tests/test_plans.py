"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from support import sf_dir
from tessella.plans import curation, fetching, modeling


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_per_class_draws_limit_rows_before_the_shuffle(spark):
    plan = _plan(curation.build_train_selection_job(spark, sf_dir("sf0.01")))
    limit_at = plan.index("WindowGroupLimit")
    exchange_after = plan.index("Exchange", limit_at)
    assert "WindowGroupLimit" in plan[exchange_after:], "a partial group limit runs before the shuffle"
    assert "TakeOrderedAndProject" in plan  # the k chosen classes are a top-k, not a full sort


def test_scans_prune_columns_and_push_filters(spark):
    plan = _plan(curation.eligible_classes_job(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<id:string,landmark_id:bigint>" in plan
    assert "IsNotNull(landmark_id)" in plan


def test_latest_attempt_is_an_aggregate_not_a_window(spark):
    plan = _plan(fetching.fetch_outcomes_job(spark, sf_dir("sf0.01")))
    assert "Window" not in plan
    assert "partial_max" in plan or "Partial" in plan or "HashAggregate" in plan


def test_scoring_ships_the_model_not_the_data(spark):
    plan = _plan(modeling.evaluate_model_job(spark, sf_dir("sf0.01")))
    assert "ArrowEvalPython" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
