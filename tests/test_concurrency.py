"""Tests for concurrent model fitting. All failures are simulated."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from posewright.models.ensemble import BroadcastEnsemble
from posewright.models.forest import RandomForest
from posewright.models.training import fit
from posewright.plans.comparison import assign, score_fits
from posewright.runtime import blas
from posewright.runtime.concurrency import (
    FIT_MEMORY_SETTING,
    ResourceBudget,
    batch_by_size,
    together,
)
from tests.builders import make_blobs, samples


def run_endless_job(spark) -> None:
    spark.range(0, 10**15, 1, 2).selectExpr("max(xxhash64(id))").collect()


def wait_for_active_job(spark) -> None:
    while not spark.sparkContext.statusTracker().getActiveJobsIds():
        time.sleep(0.05)


def test_learner_failure_cancels_other_fits_promptly(spark):
    failed_at = []

    class EndlessLearner(RandomForest):
        def fit(self, df, set_stats):
            together(spark, lambda _: run_endless_job(spark), range(100), at_once=2)

    class FailingLearner(RandomForest):
        def fit(self, df, set_stats):
            wait_for_active_job(spark)
            failed_at.append(time.monotonic())
            raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        fit(
            samples(spark, *make_blobs(30)),
            [EndlessLearner("endless"), FailingLearner("failing")],
        )
    assert time.monotonic() - failed_at[0] < 5
    assert together(spark, lambda count: spark.range(count).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]


def test_failure_does_not_cancel_unrelated_jobs(spark):
    def slow_count() -> int:
        return (
            spark.range(0, 1, 1, 1)
            .where("isnotnull(reflect('java.lang.Thread', 'sleep', 1500L + id))")
            .count()
        )

    with ThreadPoolExecutor() as pool:
        unrelated_future = pool.submit(together, spark, lambda _: slow_count(), [0])
        wait_for_active_job(spark)
        with pytest.raises(ZeroDivisionError):
            together(
                spark,
                lambda item: (
                    run_endless_job(spark) if item else time.sleep(0.3) or 1 / item
                ),
                [1, 0],
            )
        assert unrelated_future.result() == [1]


def test_claims_stay_within_budget_and_oversized_claim_runs_alone():
    budget = ResourceBudget()
    active_claims = []
    snapshots = []

    def hold_claim(amount: int) -> None:
        with budget.claim(amount, 10):
            active_claims.append(amount)
            time.sleep(0.03)
            snapshots.append(list(active_claims))
            active_claims.remove(amount)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(hold_claim, [3, 4, 50, 3, 6, 2, 9, 1]))
    assert (
        all(sum(amounts) <= 10 or amounts == [50] for amounts in snapshots)
        and max(map(len, snapshots)) > 1
    )
    assert batch_by_size([3, 4, 50, 3, 6, 2], int, 10) == [[3, 4], [50], [3, 6], [2]]


def test_blas_thread_count_is_restored_after_last_context_exits(monkeypatch):
    thread_counts = [8]
    monkeypatch.setattr(
        blas,
        "_thread_setter",
        lambda: lambda count: thread_counts.append(count) or thread_counts[-2],
    )
    with blas.single_threaded_blas():
        with blas.single_threaded_blas():
            assert thread_counts[-1] == 1
        assert thread_counts[-1] == 1
    assert thread_counts[-1] == 8


def test_low_memory_budget_scores_and_releases_folds_sequentially(spark, monkeypatch):
    events = []
    real_fit = RandomForest.fit
    real_release = BroadcastEnsemble.release
    monkeypatch.setattr(
        RandomForest, "fit", lambda *args: events.append("fit") or real_fit(*args)
    )
    monkeypatch.setattr(
        BroadcastEnsemble,
        "release",
        lambda model: events.append("release") or real_release(model),
    )
    spark.conf.set(FIT_MEMORY_SETTING, 1)
    try:
        result = score_fits(
            assign(samples(spark, *make_blobs(100)), "id"),
            "id",
            [0, 1, 2],
            [RandomForest(trees=3)],
        )
    finally:
        spark.conf.unset(FIT_MEMORY_SETTING)
    assert events == ["fit", "release"] * 3
    assert [row.scored_rows for row in result.fold_scores().collect()] == [14] * 3
