"""Session helpers: the shared checkpoint folder."""

from __future__ import annotations

from fleetlog.session import checkpoint_root, run_folder


def test_checkpoint_root_is_read_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(configured) and b.startswith(configured)
    assert spark.conf.get("spark.checkpoint.dir") == configured
