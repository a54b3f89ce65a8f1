"""Tests for table and model storage: overwrites, partial write failures and error messages."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from flowsieve.errors import InputError, ModelError
from flowsieve.frames import create_local_df
from flowsieve.session import CHECKPOINT_SETTING, new_run_folder, get_checkpoint_folder
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import VersionedOutput, OutputTable, read_output
from tests.comparing import collect_sorted
from tests.small_data import LAYOUT, MODEL, PREPROCESSING


@pytest.fixture
def table(spark, tmp_path) -> OutputTable:
    return OutputTable(spark, str(tmp_path), partition_by="name")


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


def rows(spark, *pairs):
    return create_local_df(spark, pairs, "name string, value bigint")


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "'a' as name", "if(id < 8, id, raise_error('stop')) as value"
    )


def test_partition_overwrite_preserves_other_partitions(spark, table):
    table.replace(rows(spark, ("2", 1), ("023", 1)))
    table.replace_partitions(rows(spark, ("2", 2)))
    table.append(rows(spark, ("2", 3)))

    assert collect_sorted(read_output(spark, table.path)) == [
        ("023", 1),
        ("2", 2),
        ("2", 3),
    ]
    assert collect_sorted(table.read(["023", "absent"])) == [("023", 1)]
    assert collect_sorted(table.read_last_write()) == [("2", 3)]
    assert table.superseded() == []


def test_empty_table_preserves_columns(spark, table):
    table.replace(rows(spark))

    assert (table.read().columns, table.read().count()) == (["name", "value"], 0)


def test_failed_write_is_not_committed_and_is_listed_once_superseded(spark, table):
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark))
    assert (collect_sorted(table.read()), table.superseded()) == ([("a", 1)], [])

    table.replace(rows(spark, ("b", 2)))
    assert collect_sorted(table.read()) == [("b", 2)]
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]
    assert table.path_of(table.latest()) not in table.superseded()


def test_latest_returns_most_recent_commit(spark, tmp_path):
    output = VersionedOutput(spark, f"{tmp_path}/run [1]")
    for version in range(1, 19):
        with output.next_version(step=version):
            assert output.note("step", 0) == version - 1
        assert output.latest().number == version


def test_second_concurrent_commit_fails(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        with output.next_version(writer="slow"), output.next_version(writer="fast"):
            pass

    assert output.note("writer") == "fast"


def test_model_layout_and_preprocessing_round_trip(store):
    store.save(replace(MODEL, centres=MODEL.centres + 1))
    store.save(MODEL)
    store.save_recipe(LAYOUT)
    store.save_preprocessing("alone", PREPROCESSING.unscaled())
    (loaded,) = store.load_all()

    assert (loaded.settings, loaded.preprocessing) == (MODEL.settings, PREPROCESSING)
    assert loaded.centres.tolist() == MODEL.centres.tolist()
    assert store.load_recipe() == LAYOUT
    assert store.load_preprocessing("alone") == PREPROCESSING.unscaled()


def test_failed_save_preserves_current_model(spark, store):
    store.save(MODEL)
    with pytest.raises(SparkRuntimeException):
        store.save(
            replace(MODEL, centres=MODEL.centres + 1), {"names": make_failing_df(spark)}
        )

    assert store.load("2").centres.tolist() == MODEL.centres.tolist()


def test_missing_and_invalid_models_raise_descriptive_errors(store):
    store.save(replace(MODEL, centres=MODEL.centres[:, :3]))

    with pytest.raises(ModelError, match="no model 'best'.*Saved models: 2"):
        store.load("best")
    with pytest.raises(ModelError, match="3 entries, but there are 4 slots"):
        store.load("2")
    with pytest.raises(ModelError, match="cannot name a folder"):
        store.save(replace(MODEL, name="../2"))


def test_run_folder_is_under_checkpoint_folder(spark):
    assert new_run_folder(spark, "test").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_explicit_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
