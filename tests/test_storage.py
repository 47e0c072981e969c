"""Tests for table publishing and shared directory resolution."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from creditloom.errors import InvalidSettingError, MissingInputError
from creditloom.sources.storage import (
    materialize,
    publish_table,
    read_table,
    shared_folder,
)


def make_failing_dataframe(spark):
    return spark.range(8).selectExpr("IF(id < 7, id, raise_error('stopped')) AS id")


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    path = f"{tmp_path}/with blank"
    publish_table(spark.range(3), path)
    publish_table(read_table(spark, path).selectExpr("id + 10 AS id"), path)
    assert sorted(read_table(spark, path).collect()) == [(10,), (11,), (12,)]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(make_failing_dataframe(spark), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3
    assert (
        publish_table(spark.range(5), str(tmp_path)).count()
        == read_table(spark, str(tmp_path)).count()
        == 5
    )


def test_read_rejects_partially_written_first_version(spark, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(make_failing_dataframe(spark), str(tmp_path))
    with pytest.raises(MissingInputError, match="never completely written"):
        read_table(spark, str(tmp_path))


def test_materialize_preserves_session_config(spark, configure):
    configure({"spark.sql.codegen.hugeMethodLimit": "30000"})
    original_conf = spark.conf.getAll
    materialize(spark.range(3))
    assert spark.conf.getAll == original_conf


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert {
        shared_dir in file for file in materialize(spark.range(3)).inputFiles()
    } == {True}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
