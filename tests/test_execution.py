"""Test intermediate storage, session handling, and the physical plan properties required to scale."""

import re
import sys
from types import SimpleNamespace

import pytest

from basketline.queries import fixed_weight, prices
from basketline.scratch import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from basketline.session import run_concurrently, session_settings
from tests.support import get_physical_plan


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_shared_folder_is_required_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_shared_folder(make_stub_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn"))


@pytest.mark.skipif(
    sys.platform != "linux",
    reason="only the JVM for Linux has this way to start processes",
)
def test_local_session_launches_processes_with_vfork(spark):
    assert spark._jvm.System.getProperty("jdk.lang.Process.launchMechanism") == "vfork"


def test_settings_are_restored_after_an_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.legacy.javaCharsets": "true",
    }
    with pytest.raises(InterruptedError), session_settings(spark, settings):
        raise InterruptedError
    assert [spark.conf.get(key) for key in settings] == ["8", "false"]


def test_run_concurrently_waits_for_all_steps_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_index_scan_uses_column_pruning_and_predicate_pushdown(spark, messy_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(fixed_weight.index_at_base(spark, messy_dir))
    scans = [line for line in plan.splitlines() if "price_quotes" in line]
    assert len(scans) == 2 and "partial_avg" in plan
    assert all(
        "struct<dt:date,product_id:bigint,price:double>" in scan
        and "GreaterThan(price,0.0)" in scan
        for scan in scans
    )
    assert any("EqualTo(dt,2025-05-17)" in scan for scan in scans)


def test_product_level_tables_have_no_broadcast_hints(spark, messy_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            fixed_weight.price_index_daily(spark, messy_dir)
        )


def test_top_contributors_are_limited_before_shuffle(spark, messy_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(fixed_weight.top_sku_contributors(spark, messy_dir)),
    )


def test_price_spells_add_one_shuffle_after_daily_aggregation(spark, messy_dir):
    assert (
        get_physical_plan(prices.price_spells(spark, messy_dir)).count("Exchange") == 2
    )
