"""Test lake tables, CSV exports and scratch storage."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from courselake.sources.exports import read_csv_export, write_csv_export
from courselake.sources.lake import Lake
from courselake.sources.scratch import (
    materialize,
    materialize_result,
    get_checkpoint_folder,
    short_lived_scratch,
)
from tests.support import assert_same_rows, values

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, n int")


def test_create_layers_is_idempotent_and_rejects_conflicting_location(spark, tmp_path):
    root = tmp_path / "it's a lake"
    for _ in range(2):
        Lake(spark, root, "layers_").create_layers()
    assert sorted(path.name for path in root.iterdir()) == ["bronze", "gold", "silver"]
    assert (
        Lake(spark, root, "layers_").gold.table("t").replace(spark.range(2)).count()
        == 2
    )
    with pytest.raises(ValueError, match="lies at"):
        Lake(spark, tmp_path / "elsewhere", "layers_").create_layers()


def test_replacement_is_immediately_visible_to_catalog_readers(spark, lake):
    table = lake.bronze.table("numbers")
    for df in (
        spark.range(3),
        spark.range(5, 6),
        spark.sql("SELECT 'x' AS other, 1 AS shape"),
    ):
        table.replace(df)
        assert_same_rows(spark.table(table.name), df)
    assert len(table.versions.unused()) == 2


def test_table_can_be_replaced_from_itself(spark, lake):
    table = lake.bronze.table("days")
    table.replace(days(spark, (FIRST, 1), (SECOND, 2)), ["day"])
    table.replace(table.read().filter("n = 2"), ["day"])
    assert values(table.read()) == [(SECOND, 2)]


def test_failed_write_preserves_previous_rows(spark, lake):
    table = lake.silver.table("numbers")
    table.replace(spark.range(2))
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("lost executor")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert values(table.read(), "id") == values(spark.table(table.name), "id") == [0, 1]


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_table_is_readable_after_every_catalog_statement(
    spark, lake, monkeypatch, partition_by
):
    table = lake.silver.table("days")
    original_sql = type(spark).sql
    snapshots = []

    def execute_and_snapshot(session, statement):
        result = original_sql(session, statement)
        snapshots.append(values(spark.table(table.name), "n"))
        return result

    table.replace(days(spark, (FIRST, 1)), partition_by)
    monkeypatch.setattr(type(spark), "sql", execute_and_snapshot)
    table.replace(days(spark, (SECOND, 2)).withColumn("more", F.lit(0)), partition_by)
    assert snapshots == [[1], [2]]


def test_empty_catalog_recovers_tables_from_storage(spark, lake):
    lake.gold.table("days").append(days(spark, (FIRST, 1)), ["day"])
    reopened_table = Lake(spark, lake.root, "reopened_").gold.table("days")
    assert values(reopened_table.read()) == [(FIRST, 1)]
    lake.gold.table("days").append(days(spark, (SECOND, 2)), ["day"])
    reopened_table.refresh()
    assert values(spark.table("reopened_gold.days"), "n") == [1, 2]


def test_only_written_or_specified_partitions_are_replaced(spark, lake):
    table = lake.bronze.table("days")
    table.replace_partitions(days(spark, (FIRST, 1), (SECOND, 2), (THIRD, 3)), ["day"])
    table.replace_partitions(days(spark, (FIRST, 10)), ["day"], [FIRST, SECOND])
    assert values(table.read()) == [(FIRST, 10), (THIRD, 3)]
    table.replace_partitions(days(spark, (FIRST, 1)).filter("n < 0"), ["day"], [THIRD])
    assert values(table.read()) == [(FIRST, 10)]


def test_append_rejects_schema_or_partitioning_mismatch(spark, lake):
    table = lake.bronze.table("days")
    table.append(days(spark, (FIRST, 1)), ["day"])
    with pytest.raises(ValueError, match="holds"):
        table.append(days(spark, (FIRST, 1)).withColumn("n", F.lit("text")), ["day"])
    with pytest.raises(ValueError, match="partitioned"):
        table.append(days(spark, (FIRST, 1)))


def test_adopted_external_files_are_never_modified(spark, lake, tmp_path):
    path, df = str(tmp_path / "given"), spark.range(3)
    df.write.parquet(path)
    table = lake.silver.table("numbers")
    table.adopt(path, df.schema)
    with pytest.raises(ValueError, match="adopted"):
        table.append(df)
    table.replace(table.read().selectExpr("id * 2 AS doubled"))
    assert values(spark.read.parquet(path), "id") == [0, 1, 2]


def test_non_lake_table_with_same_name_is_not_overwritten(spark, lake):
    lake.create_layers()
    spark.range(3).write.saveAsTable(f"{lake.gold.name}.theirs")
    with pytest.raises(ValueError, match="not one of the lake's tables"):
        lake.gold.table("theirs").replace(spark.sql("SELECT 'x' AS other"))
    spark.catalog.refreshTable(f"{lake.gold.name}.theirs")
    assert values(spark.table(f"{lake.gold.name}.theirs"), "id") == [0, 1, 2]


def test_invalid_name_or_missing_table_raises(lake):
    with pytest.raises(ValueError, match="catalog name"):
        lake.gold.table("../other")
    with pytest.raises(FileNotFoundError, match="not been written"):
        lake.gold.table("unwritten").read()


def test_csv_export_overwrites_previous_export(spark, tmp_path):
    characters = ["", *'a", \\\n\r\0#\ufeff']
    texts = [None, *map("".join, product(characters, repeat=3))]
    schema = "text string, kind string, last string"
    df = spark.createDataFrame([(text, "b", text) for text in texts], schema)
    write_csv_export(df.withColumn("kind", F.lit("a")), tmp_path, "kind")
    export_dir = Path(write_csv_export(df, tmp_path, "kind", 500).removeprefix("file:"))
    assert {file.parent.name for file in export_dir.rglob("*.csv")} == {"kind_folder=b"}
    assert all(
        file.read_text().startswith("text,kind,last\n")
        for file in export_dir.rglob("*.csv")
    )
    assert_same_rows(read_csv_export(spark, tmp_path, df.schema), df)


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert all(get_checkpoint_folder(spark) in file for file in files)


def test_short_lived_scratch_removes_only_its_own_files(spark):
    existing_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
    assert existing_df.count() == materialize(spark.range(1)).count() == 1


def test_materialize_result_removes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert values(materialize_result(spark, compute), "id") == [1, 2]
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()


def test_cluster_requires_shared_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
