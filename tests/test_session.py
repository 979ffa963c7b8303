"""Where jobs write, and the settings a session gets."""

from wagegrid import session


def test_output_root_prefers_configured_folder(spark):
    assert session.output_root(spark) == spark.conf.get("wagegrid.output.dir").rstrip("/")
    assert session.output_path(spark, "job", "part").endswith("/job/part")


def test_shared_dir_is_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_table_path(tmp_path):
    assert session.table_path(str(tmp_path), "postings") == f"{tmp_path}/postings.parquet"
    assert session.table_path("hdfs://namenode/data/", "postings") == "hdfs://namenode/data/postings.parquet"


def test_cluster_without_shared_folder_is_refused():
    import types

    import pytest

    # A stand-in for a cluster session that names no folder.
    context = types.SimpleNamespace(master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None)
    cluster = types.SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)
