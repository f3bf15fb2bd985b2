"""Tests for partitioned and versioned tables: reruns, empty writes, failed writes and schema evolution."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from haulhouse.sources.schemas import SchemaMismatchError
from haulhouse.sources.tables import PartitionedTable, VersionedTable
from tests.compare import collect_rows, collect_values

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.fixture
def daily(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(
        spark, str(tmp_path / "daily"), ("load_date",), allow_new_columns=True
    )
    table.replace(spark.range(2), load_date=MONDAY)
    return table


def create_partially_failing_df(spark):
    """Return a DataFrame that simulates a partial write: one task writes its rows before the other fails."""
    return spark.range(4, numPartitions=2).selectExpr(
        "if(id = 3, raise_error('stopped'), id + 10) AS id"
    )


def test_replacing_partition_preserves_other_partitions(spark, daily):
    daily.replace(spark.range(5), load_date=TUESDAY)
    assert daily.replace(
        spark.range(7, 8), {"total": F.sum("id")}, load_date=TUESDAY
    ) == {"rows": 1, "total": 7}
    assert collect_rows(daily.read()) == [(0, MONDAY), (1, MONDAY), (7, TUESDAY)]
    assert collect_rows(daily.read(load_date=TUESDAY)) == [(7, TUESDAY)]


def test_empty_write_clears_partition(spark, daily):
    daily.replace(spark.range(0), load_date=MONDAY)
    assert daily.exists(load_date=MONDAY) and daily.read().count() == 0


def test_replace_each_overwrites_listed_partitions_even_if_one_is_empty(spark, daily):
    daily.replace_each(
        spark.range(1).withColumn("load_date", lit(TUESDAY)), [MONDAY, TUESDAY]
    )
    assert collect_rows(daily.read()) == [(0, TUESDAY)]


def test_failed_write_is_not_visible_to_readers(spark, daily):
    for load_date in (MONDAY, TUESDAY):
        with pytest.raises(Exception, match="stopped"):
            daily.replace(create_partially_failing_df(spark), load_date=load_date)
    assert collect_rows(daily.read()) == [(0, MONDAY), (1, MONDAY)]
    assert not daily.exists(load_date=TUESDAY)


def test_new_columns_are_null_for_existing_rows_without_rewriting_files(spark, daily):
    old_files = daily.read().inputFiles()
    daily.replace(spark.range(1).withColumn("note", lit("new")), load_date=TUESDAY)
    assert collect_rows(daily.read(), "load_date", "note") == [
        (MONDAY, None),
        (MONDAY, None),
        (TUESDAY, "new"),
    ]
    assert set(old_files) < set(daily.read().inputFiles())


@pytest.mark.parametrize(
    "column, reason",
    [("id AS renamed", "id REMOVED"), ("string(id) AS id", "id TYPE_CHANGED")],
)
def test_breaking_schema_changes_are_rejected(spark, daily, column, reason):
    with pytest.raises(SchemaMismatchError, match=reason):
        daily.replace(spark.range(1).selectExpr(column), load_date=MONDAY)
    assert daily.read().count() == 2


@pytest.mark.parametrize("run_id", ["../other", "a/b", "", "*"])
def test_path_unsafe_partition_values_are_rejected(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="letters, digits"):
        PartitionedTable(spark, str(tmp_path), ("run_id",)).replace(
            spark.range(1), run_id=run_id
        )


def test_string_partition_values_preserve_leading_zeros(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ("run_id",))
    table.replace(spark.range(1), run_id="007")
    assert collect_values(table.read(), "run_id") == ["007"]


def test_reading_missing_partition_or_table_raises(spark, tmp_path, daily):
    with pytest.raises(FileNotFoundError):
        daily.read(load_date=TUESDAY)
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "missing")).read()


def test_previous_version_stays_readable_after_deriving_new_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 5 AS id"))
    assert (collect_values(previous_df, "id"), collect_values(table.read(), "id")) == (
        [0, 1],
        [5, 6],
    )


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    spark.range(9).write.parquet(str(tmp_path / "version-00000002"))
    assert collect_values(table.read(), "id") == [0]
    table.replace(spark.range(3, 4))
    assert collect_values(table.read(), "id") == [3]
