"""Test shared storage, broadcast size checks and concurrent actions."""

from types import SimpleNamespace

import pytest

from claimspan import runtime


class FakeSparkSession:
    """SparkSession stub for testing cluster configuration without a running cluster."""

    def __init__(self, master: str, conf: dict):
        self.conf = conf
        self.checkpoint_folders = []
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=self.checkpoint_folders.append,
        )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = FakeSparkSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.new_folder(session, "reports").startswith(
        "hdfs:///shared/claimspan/reports-"
    )
    assert session.checkpoint_folders == ["hdfs:///shared"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(FakeSparkSession("yarn", {}))


def test_local_mode_sets_default_checkpoint_dir():
    session = FakeSparkSession("local[2]", {})
    assert [runtime.get_shared_folder(session)] == session.checkpoint_folders


@pytest.mark.parametrize(("size", "is_broadcast"), [(5, True), (6, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, configure, capsys, size, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(100).join(
        runtime.broadcast_if_small(spark.range(size), max_rows=5), "id"
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == size


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(n).count for n in range(12)]
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_large_table_is_not_broadcast_despite_small_size_estimate(spark, capsys):
    large_df = runtime.broadcast_if_small(spark.range(6), max_rows=5)
    spark.range(100).join(large_df, "id", "left_semi").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_session_setting_is_restored_after_exception(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with pytest.raises(ZeroDivisionError), runtime.session_setting(
        spark, config_key, 5
    ):
        assert spark.conf.get(config_key) == "5"
        raise ZeroDivisionError
    assert spark.conf.get(config_key) == original_value
