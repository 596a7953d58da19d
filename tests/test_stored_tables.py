from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notelake.operators.merge import AmbiguousMergeError
from notelake.scratch import (
    SHUFFLE_CLEANUP_KEY,
    get_scratch_root,
    shuffles_released,
    stage,
    staged,
)
from notelake.shipping import ship_package
from notelake.sources import stored
from notelake.sources.folders import Folder
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.sources.stored import TableSpec
from tests.support import assert_rows_equal, make_df, rows_of, write_inputs

SCHEMA = StructType().add("k", "long").add("v", "string")
UNPARTITIONED_SPEC = TableSpec("gold", "plain", SCHEMA)
MONTHLY_SPEC = TableSpec(
    "gold", "monthly", SCHEMA, month=lambda: F.floor(F.col("k") / 100), key=("k",)
)
SCHEMALESS_SPEC = TableSpec("bronze", "any")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def list_data_folders(table) -> list[str]:
    return Folder(table.spark, table.path).names()


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, MONTHLY_SPEC], ids=str)
def test_empty_snapshot_overwrites_table_unless_skip_empty(lake, rows, spec):
    table = lake.table(spec)
    assert table.replace(rows(), skip_empty=True)
    table.replace(rows((1, "a")))
    assert not table.replace(rows(), skip_empty=True)
    assert rows_of(table.read()) == [(1, "a")]
    assert table.replace(rows())
    assert (table.read().columns, rows_of(table.read())) == (["k", "v"], [])


def test_self_overwrite_keeps_previous_snapshot_readable(lake, rows):
    before_df = lake.materialize(UNPARTITIONED_SPEC, rows((1, "a")))
    after_df = lake.materialize(
        UNPARTITIONED_SPEC, before_df.withColumn("k", F.col("k") + 1)
    )
    assert (rows_of(before_df), rows_of(after_df)) == ([(1, "a")], [(2, "a")])


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, lake, rows):
    table = lake.table(UNPARTITIONED_SPEC)
    table.replace(rows((1, "a")))
    failing_col = F.when(F.col("id") == 7, F.raise_error(F.lit("planted"))).otherwise(
        "x"
    )
    failing_df = spark.range(8, numPartitions=1).select(
        F.col("id").alias("k"), failing_col.alias("v")
    )
    with pytest.raises(Exception, match="planted"):
        table.replace(failing_df)
    assert rows_of(table.read()) == [(1, "a")]
    assert len(list_data_folders(table)) == 1


def test_read_ignores_uncommitted_files(lake, rows):
    table = lake.table(UNPARTITIONED_SPEC)
    table.replace(rows((1, "a")))
    rows((2, "b")).write.parquet(f"{table.path}/v2-killed")
    table.append_new(rows((2, "b")), ["k"])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    assert table.superseded() == ["v2-killed"]


def test_append_new_skips_existing_keys_including_null(lake, rows):
    table = lake.table(UNPARTITIONED_SPEC)
    table.append_new(rows((1, "a"), (None, "n")), ["k"])
    for _ in range(2):
        table.append_new(rows((1, "changed"), (None, "again"), (2, "b")), ["k"])
    assert_rows_equal(table.read(), [(1, "a"), (None, "n"), (2, "b")])
    assert len(list_data_folders(table)) == 2


def test_repeated_appends_trigger_folder_compaction(lake, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDED_FOLDERS", 2)
    table = lake.table(UNPARTITIONED_SPEC)
    for key in range(6):
        table.append_new(rows((key, "v")), ["k"])
    assert_rows_equal(table.read(), [(key, "v") for key in range(6)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_replace_keys_defers_file_rewrites_until_compaction(lake, rows):
    table = lake.table(MONTHLY_SPEC)
    table.replace(rows((101, "a"), (201, "b"), (201, "c"), (202, "d"), (301, "e")))
    files_before = set(table.read().inputFiles())
    table.replace_keys(rows((201,), (301,), (401,)), rows((201, "x"), (401, "y")))
    table.replace_keys(rows((401,)), rows())
    table.append_new(rows((301, "back"), (202, "ignored")), ["k"])
    expected = [(101, "a"), (201, "x"), (202, "d"), (301, "back")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read_keys(rows((201,), (401,)).select("k")), [(201, "x")])
    assert files_before < set(table.read().inputFiles())

    assert (table.compact(), table.compact()) == (True, False)
    assert_rows_equal(
        lake.spark.read.parquet(table.location()).select("k", "v"), expected
    )


def test_folder_compaction_preserves_deletes_from_merges(lake, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDED_FOLDERS", 2)
    table = lake.table(MONTHLY_SPEC)
    table.replace(rows(*((key, "old") for key in range(8))))
    for key in range(5):
        table.replace_keys(rows((key,), (key + 1,)), rows((key + 1, "new")))
    assert_rows_equal(table.read(), [(5, "new"), (6, "old"), (7, "old")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5


def test_empty_merges_leave_no_active_empty_folders(lake, rows):
    table = lake.table(MONTHLY_SPEC)
    for values in ([], [(101, "a")], [], [], []):
        table.replace_keys(rows(*values).select("k"), rows(*values))
    _, non_empty_folder = list_data_folders(table)
    assert rows_of(table.read()) == [(101, "a")]
    assert all(non_empty_folder in file for file in table.read().inputFiles())


def test_release_superseded_deletes_only_folders_from_current_run(spark, lake, rows):
    lake.table(UNPARTITIONED_SPEC).replace(rows((0, "earlier run")))
    (previous_run_folder,) = list_data_folders(lake.table(UNPARTITIONED_SPEC))
    current_lake = Lake(spark, lake.root, catalog_prefix=None)
    for key in range(4):
        current_lake.table(UNPARTITIONED_SPEC).replace(rows((key, "v")))
    current_lake.release_superseded()
    assert len(list_data_folders(current_lake.table(UNPARTITIONED_SPEC))) == 3
    assert current_lake.table(UNPARTITIONED_SPEC).superseded() == [previous_run_folder]
    assert rows_of(current_lake.read(UNPARTITIONED_SPEC)) == [(3, "v")]


@pytest.fixture
def target(spark, lake):
    values = [(1, "a", "x"), (2, "b", "y"), (2, "b", "y"), (None, "n", "z")]
    lake.table(SCHEMALESS_SPEC).replace(
        make_df(spark, "k long, v string, extra string", values)
    )
    return lake.table(SCHEMALESS_SPEC)


def test_upsert_applies_null_updates_preserves_other_columns_and_inserts(target, rows):
    target.upsert(rows((2, None), (3, "c"), (3, "d"), (None, "m")), ["k"])
    expected_existing = [
        (1, "a", "x"),
        (2, None, "y"),
        (2, None, "y"),
        (None, "n", "z"),
    ]
    assert_rows_equal(
        target.read(),
        [*expected_existing, (3, "c", None), (3, "d", None), (None, "m", None)],
    )


def test_upsert_keyed_on_all_source_columns_is_insert_only(target, rows):
    rows_before = rows_of(target.read())
    target.upsert(rows((1, "a"), (1, "b")), ["k", "v"])
    assert_rows_equal(target.read(), [*rows_before, (1, "b", None)])


def test_upsert_with_empty_or_invalid_source_leaves_target_unchanged(target, rows):
    files_before = target.read().inputFiles()
    target.upsert(rows(), ["k"])
    with pytest.raises(AmbiguousMergeError):
        target.upsert(rows((1, "p"), (1, "q")), ["k"])
    with pytest.raises(ValueError, match="no columns w"):
        target.upsert(rows((1, "p")).withColumnRenamed("v", "w"), ["k"])
    assert target.read().inputFiles() == files_before
    assert len(list_data_folders(target)) == 1


def test_catalog_entries_track_writes_and_drop_without_deleting_data(
    spark, tmp_path, rows
):
    lake = Lake(spark, str(tmp_path / "it's a lake"), catalog_prefix="follow_")
    table = lake.table(MONTHLY_SPEC)
    table.replace(rows((101, "a"), (201, "b")))
    assert spark.table("follow_gold.monthly").count() == 2
    table.replace_keys(rows((201,)).select("k"), rows((201, "c")))
    assert_rows_equal(spark.table("follow_gold.monthly"), [(101, "a"), (201, "c")])

    spark.sql("DROP VIEW follow_gold.monthly")
    table.register()
    table.register()
    assert_rows_equal(spark.table("follow_gold.monthly"), [(101, "a"), (201, "c")])

    table.compact()
    spark.sql("DROP TABLE follow_gold.monthly")
    table.register()
    assert_rows_equal(spark.table("follow_gold.monthly"), [(101, "a"), (201, "c")])

    lake.table(SCHEMALESS_SPEC).replace(rows((1, "a")))
    lake.table(SCHEMALESS_SPEC).replace(rows((1, "a")).withColumn("more", F.lit(True)))
    assert rows_of(spark.table("follow_bronze.raw_any")) == [(1, "a", True)]


def test_scratch_lake_drops_catalog_entries_but_keeps_data_on_exit(spark, rows):
    with Lake.named_scratch(spark) as lake:
        result_df = lake.materialize(UNPARTITIONED_SPEC, rows((1, "a")))
        assert spark.catalog.tableExists(f"{lake.catalog_prefix}gold.plain")
    assert not spark.catalog.listDatabases(f"{lake.catalog_prefix}*")
    assert rows_of(result_df) == [(1, "a")]


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path, rows):
    spark.sql(f"CREATE DATABASE taken_gold LOCATION '{tmp_path}/theirs'")
    rows((1, "theirs")).write.saveAsTable("taken_gold.plain")
    with pytest.raises(ValueError, match="not an external table"):
        Lake(spark, str(tmp_path / "lake"), "taken_").table(UNPARTITIONED_SPEC).replace(
            rows((2, "ours"))
        )
    assert rows_of(spark.table("taken_gold.plain")) == [(1, "theirs")]


def test_missing_locations_and_columns_fail_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="no output location"):
        Lake(spark, "")
    with pytest.raises(FileNotFoundError):
        Inputs(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no table perfis"):
        Inputs(spark, str(tmp_path)).read("perfis")
    valid_inputs = Inputs(spark, write_inputs(tmp_path / "complete"))
    valid_inputs.read("perfis").drop("altura").write.parquet(
        str(tmp_path / "perfis.parquet")
    )
    with pytest.raises(ValueError, match="lacks the columns altura"):
        Inputs(spark, str(tmp_path)).read_checked("perfis")


def test_staging_uses_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    staged_df = stage(rows((1, "a")))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in staged_df.inputFiles()[0]
    with staged(staged_df) as temp_df:
        folder = Folder(spark, temp_df.inputFiles()[0].rpartition("/")[0])
        assert folder.exists()
    assert not folder.exists()


def test_staged_data_is_readable_after_shuffle_cleanup(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with shuffles_released(spark):
        counts_df = stage(spark.range(10).groupBy((F.col("id") % 2).alias("k")).count())
    assert_rows_equal(counts_df, [(0, 5), (1, 5)])
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting


def test_ship_package_is_idempotent(spark):
    for _ in range(2):
        ship_package(spark)
    assert (
        len([path for path in spark.sparkContext.listFiles if path.endswith(".zip")])
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
