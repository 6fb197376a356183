"""Tests for path-based and catalog tables."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketline.sources import tables
from basketline.sources.tables import (
    IncompleteTableError,
    Partitioning,
    Table,
    TableSpec,
)
from basketline.sources.warehouse import CORE_TABLES, Warehouse
from tests.support import assert_rows, make_df, local_path

SCHEMA = "dt DATE, amount BIGINT"
MONTHLY_SPEC = TableSpec("monthly", SCHEMA, Partitioning.MONTH, order=("dt", "amount"))
DAILY_SPEC = TableSpec("daily", SCHEMA, Partitioning.DAY)
MAY_30 = date(2025, 5, 30)
MAY_31 = date(2025, 5, 31)
JUNE_1 = date(2025, 6, 1)
JULY_1 = date(2025, 7, 1)
ROWS = [(MAY_30, 1), (MAY_31, 2), (JUNE_1, 3)]


@pytest.fixture(params=["warehouse", "database"])
def store(request) -> Warehouse:
    return request.getfixturevalue(request.param)


def filled(store: Warehouse, spec: TableSpec = MONTHLY_SPEC) -> Table:
    table = store.table(spec)
    table.replace(make_df(store.spark, SCHEMA, ROWS))
    return table


def doubled(rows):
    return rows.withColumn("amount", F.col("amount") * 2)


def test_new_tables_are_listed_and_empty(store):
    names = sorted(spec.name for spec in CORE_TABLES)
    assert store.create_tables() == store.create_tables() == names
    assert_rows(store.row_counts(), [(name, 0) for name in names])
    assert store.table(MONTHLY_SPEC).first_day() is None


def test_replace_overwrites_all_existing_rows(spark, store):
    table = filled(store)
    table.replace(make_df(spark, SCHEMA, [(MAY_30, 9)]))
    assert_rows(table.read(), [(MAY_30, 9)])


@pytest.mark.parametrize("spec", [MONTHLY_SPEC, DAILY_SPEC], ids=["monthly", "daily"])
def test_replace_days_preserves_other_days_and_can_clear_partition(spark, store, spec):
    table = filled(store, spec)
    table.replace_days(make_df(spark, SCHEMA, [(MAY_31, 20)]), [MAY_31, JUNE_1, JULY_1])
    assert_rows(table.read(), [(MAY_30, 1), (MAY_31, 20)])
    assert (table.first_day(), table.last_day()) == (MAY_30, MAY_31)


def test_date_range_read_prunes_partitions(store):
    df = filled(store).read(MAY_31, MAY_31)
    assert_rows(df, [(MAY_31, 2)])
    assert {Path(file).parent.name for file in df.inputFiles()} == {"ym=202505"}


def test_rows_are_sorted_within_files(spark, store):
    table = store.table(MONTHLY_SPEC)
    table.replace(
        make_df(spark, SCHEMA, [(ROWS[i % 3][0], i * 37 % 101) for i in range(101)])
    )
    rows_per_file = [
        list(zip(*pq.ParquetFile(file).read().to_pydict().values()))
        for file in local_path(table.path).glob("*/*.parquet")
    ]
    assert rows_per_file and all(rows == sorted(rows) for rows in rows_per_file)


def test_batch_writes_are_idempotent(spark, store):
    table = filled(store)
    log_table = store.table(TableSpec("log", SCHEMA, Partitioning.MONTH, batched=True))
    for batch_id in (0, 0, 1):
        table.update(doubled, [MAY_31], batch_id)
        log_table.append_batch(make_df(spark, SCHEMA, [(MAY_30, batch_id)]), batch_id)
    assert_rows(table.read(), [(MAY_30, 1), (MAY_31, 8), (JUNE_1, 3)])
    assert_rows(log_table.read(MAY_30, MAY_30), [(MAY_30, 0), (MAY_30, 1)])


def test_update_rolls_back_on_failure_after_partition_delete(store, monkeypatch):
    table = filled(store)

    def clear_partition_then_fail(*_, **__):
        table._clear("202505")
        raise InterruptedError

    monkeypatch.setattr(table, "_write", clear_partition_then_fail)
    with pytest.raises(InterruptedError):
        table.update(doubled, [MAY_31], batch_id=0)
    assert_rows(table.read(), [(JUNE_1, 3)])
    assert_rows(store.read(MONTHLY_SPEC), ROWS)
    assert_rows(store.read(MONTHLY_SPEC, MAY_31), ROWS[1:])

    store.table(MONTHLY_SPEC).update(doubled, [MAY_31], batch_id=0)
    assert_rows(store.read(MONTHLY_SPEC), [(MAY_30, 1), (MAY_31, 4), (JUNE_1, 3)])


def test_failed_replace_leaves_table_unreadable_until_retried(spark, warehouse):
    table = filled(warehouse, DAILY_SPEC)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            make_df(spark, SCHEMA, ROWS)
            .repartition(2)
            .withColumn("amount", F.raise_error("stopped"))
        )
    with pytest.raises(IncompleteTableError):
        warehouse.read(DAILY_SPEC)
    assert_rows(filled(warehouse, DAILY_SPEC).read_finished(), ROWS)


def test_tracks_changed_days_for_consumer_and_removes_undo_files(spark, warehouse):
    table = filled(warehouse, DAILY_SPEC)
    assert table.changed_days("report") is None
    table.caught_up("report")
    table.update(doubled, [MAY_31])
    table.replace_days(make_df(spark, SCHEMA, []), [JUNE_1])
    assert table.changed_days("report") == [MAY_31, JUNE_1]
    assert not list(local_path(warehouse.root).glob("_undo/*"))
    assert filled(warehouse, DAILY_SPEC).changed_days("report") is None


def test_upserts_are_merged_on_read_and_compacted_periodically(
    spark, store, monkeypatch
):
    def sum_by_day(df):
        return df.groupBy("dt").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table = store.table(TableSpec("totals", SCHEMA, batched=True, merge=sum_by_day))
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert_batch(make_df(spark, SCHEMA, [(MAY_30, 10**batch_id)]), batch_id)
    assert_rows(table.read(), [(MAY_30, 1111)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch_id=-1",
        "batch_id=3",
    }


def test_update_does_not_rewrite_other_day_partitions(spark, store):
    table = filled(Warehouse(spark, store.root, store.database, day_partitions=True))
    unaffected_files = set(table.read(MAY_30, MAY_30).inputFiles())
    store.table(MONTHLY_SPEC).update(doubled, [MAY_31])
    assert_rows(store.read(MONTHLY_SPEC), [(MAY_30, 1), (MAY_31, 4), (JUNE_1, 3)])
    assert unaffected_files < set(store.read(MONTHLY_SPEC).inputFiles())


def test_new_catalog_table_discovers_existing_files(spark, warehouse):
    filled(warehouse)
    Warehouse(
        spark, os.path.relpath(local_path(warehouse.root)), "reopened"
    ).create_tables([MONTHLY_SPEC])
    assert_rows(spark.sql("SELECT dt, amount FROM reopened.monthly"), ROWS)


def test_existing_table_definition_is_preserved(spark):
    store = Warehouse(spark, database="defined_by_hand")
    spark.sql(
        "CREATE TABLE defined_by_hand.daily (note STRING, amount BIGINT, dt DATE) USING orc"
    )
    table = filled(store, DAILY_SPEC)
    assert_rows(
        spark.table("defined_by_hand.daily"),
        [(None, amount, dt) for dt, amount in ROWS],
    )
    with pytest.raises(ValueError, match="partitioned by"):
        table.replace_days(make_df(spark, SCHEMA, ROWS[:1]), [MAY_30])
    assert_rows(table.read(), ROWS)
