from __future__ import annotations

from types import SimpleNamespace

import pytest

from posewright.runtime import shaping, storage
from posewright.runtime.shaping import Lookup
from tests.comparing import collect_sorted_tuples


def make_stub_session(master: str, shared_dir: str | None):
    """Build a stub SparkSession that only holds configuration and a checkpoint directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: shared_dir}
    )


def test_shared_folder_is_read_from_session_config():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert storage.scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert session.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(make_stub_session(master, None))


def test_local_mode_creates_and_reuses_shared_folder():
    session = make_stub_session("local[4]", None)
    assert (
        storage.shared_folder(session)
        == storage.shared_folder(session)
        == session.sparkContext.folder
    )


def test_large_lookup_salts_skewed_key_and_matches_broadcast_join(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN NULL ELSE id % 50 END AS key"
    )
    lookup = Lookup.of(
        df.where("NOT key <=> 7").groupBy("key").count(), ["key"], "count"
    )
    broadcast_rows = collect_sorted_tuples(lookup.attach(df, "id", "left"))
    assert len(broadcast_rows) == 3000 and broadcast_rows[0] == (0, None, 2000)

    monkeypatch.setattr(shaping, "BROADCAST_BYTES", lookup.size_bytes - 1)
    monkeypatch.setattr(shaping, "ROWS_PER_SALT", 50)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        salted_rows = collect_sorted_tuples(
            lookup.attach(df, "id", "left").selectExpr("*", "spark_partition_id()")
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert [row[:3] for row in salted_rows] == broadcast_rows
    assert (
        len({partition_id for _, key, _, partition_id in salted_rows if key is None})
        > 4
    )
