from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope, shared_folder
from starloom.runtime.session import temporary_defaults
from starloom.runtime.settings import MissingSettingsError
from starloom.runtime.sizing import is_broadcastable


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(shared_dir)
        for path in get_input_files(materialize(spark.range(3)))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(MissingSettingsError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_shared_dir(master))


def test_local_session_creates_default_checkpoint_dir():
    session = mock_session_without_shared_dir("local[2]")
    shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (materialized_df,) = map_in_parallel(spark, materialize, [spark.range(3)])
        scoped_files = get_input_files(materialized_df)
        assert materialized_df.count() == 3
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert all(path.exists() for path in unscoped_files)


def test_temporary_defaults_keep_explicit_settings_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with temporary_defaults(spark, {configured_key: "99", unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1m",
        )
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("limit", "small"), [("8KB", True), ("7k", False), ("-1", False)]
)
def test_is_broadcastable_respects_broadcast_threshold(spark, limit, small):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert is_broadcastable(spark.range(1000)) is small
