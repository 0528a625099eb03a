"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import os

from lakeshift.session import RECOMMENDED_CONF, checkpoint_root, load_table, table_path, work_dir


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and root == configured.rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and not os.path.exists(first.removeprefix("file:"))


def test_table_paths(spark, sf0001):
    assert table_path("/data/tables", "people") == "/data/tables/people.parquet"
    assert table_path("s3a://bucket/tables/", "people") == "s3a://bucket/tables/people.parquet"
    assert load_table(spark, sf0001, "watches").count() > 0


def test_recommended_settings_enable_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


def test_remove_work_dirs_deletes_only_folders_made_here(spark, scratch):
    from lakeshift.session import remove_work_dirs

    remove_work_dirs(spark)
    kept = os.path.join(scratch, "kept")
    spark.range(3).write.parquet(kept)
    made = work_dir(spark, "temporary")
    spark.range(3).write.parquet(made)
    unused = work_dir(spark, "never-written")
    assert remove_work_dirs(spark) == 1
    assert not os.path.exists(made.removeprefix("file:")) and not os.path.exists(unused.removeprefix("file:"))
    assert spark.read.parquet(kept).count() == 3
    assert os.path.isdir(checkpoint_root(spark).removeprefix("file:"))
