from pathlib import Path
from types import SimpleNamespace

import pytest

from driftload.errors import ConcurrentWriteError, DriftloadError
from driftload.filesystem import VersionedDocument, StoragePath
from driftload.scratch import materialize, scratch_scope, get_scratch_root
from driftload.session import build_session, session_settings, use_parsing_settings


def test_latest_version_is_visible_to_other_readers(spark, tmp_path):
    writer, reader = (
        VersionedDocument(StoragePath(spark, str(tmp_path))) for _ in range(2)
    )
    assert reader.latest() is None
    for version in (1, 2):
        writer.save({"text": "é\n" * version})
        assert reader.latest() == {"text": "é\n" * version}


def test_existing_version_cannot_be_overwritten(spark, tmp_path):
    document = VersionedDocument(StoragePath(spark, str(tmp_path)))
    document.save({"writer": "first"}, 1)
    with pytest.raises(ConcurrentWriteError):
        document.save({"writer": "second"}, 1)
    assert document.latest() == {"writer": "first"}


def test_materialized_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert scoped_df.count() == 3
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DriftloadError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_parsing_settings_respect_session_config_and_reset_on_exit(spark):
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with use_parsing_settings(spark):
        assert (
            int(spark.conf.get(min_partitions_key))
            > spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, {min_partitions_key: "3"}), use_parsing_settings(
        spark
    ):
        assert spark.conf.get(min_partitions_key) == "3"
    assert spark.conf.get(min_partitions_key, None) is None


def test_session_config_overrides_library_defaults(spark):
    timezone_key = "spark.sql.session.timeZone"
    assert spark.conf.get(timezone_key) == "UTC"
    with session_settings(spark, {timezone_key: "Asia/Tokyo"}):
        assert build_session().conf.get(timezone_key) == "Asia/Tokyo"
