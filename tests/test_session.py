"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

from linkgraph.session import RECOMMENDED_CONF, checkpoint_dir, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    # Spark keeps its checkpoints in a subfolder of the configured one
    assert configured.rstrip("/").split("/")[-1] in checkpoint_dir(spark)


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_dir(spark).rstrip("/"))


def test_recommended_settings_enable_adaptive_skew_handling():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
