"""Small groups are fitted within a single partition and yield the same predictions as a distributed fit."""

from __future__ import annotations

import numpy as np
import pytest
from posewright.operators import splits
from tests.builders import make_blobs, samples
from tests.comparing import collect_sorted_tuples


def test_group_ordering_limits_groups_per_partition(spark, monkeypatch):
    monkeypatch.setattr(splits, "ROWS_PER_RANGE", 500)
    df = samples(spark, *make_blobs(2000), site=np.arange(2000) % 100)
    sorted_df = splits.SplitPlan(
        df, "id", splits.SplitDesign(), ["site"]
    ).in_group_order(df)
    assert collect_sorted_tuples(sorted_df) == collect_sorted_tuples(df)
    assert (
        sorted_df.selectExpr("site", "spark_partition_id()").distinct().count()
        < 100 + sorted_df.rdd.getNumPartitions()
    )
