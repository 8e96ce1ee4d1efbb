"""Inputs that jobs must survive: empty results, damaged files, odd text."""

import math

import pytest

from inventory_rows import GOLDEN_ROWS, inventory_df
from patchscope.operators import training as tr
from patchscope.plans import features, training
from patchscope.sources import sinks


def test_stored_folders_are_those_of_this_run(spark, scratch):
    rows = spark.createDataFrame([("a/", 1), ("b/", 2)], "folder string, n int")
    path = f"{scratch}/table"
    assert sinks.write_folder_partitions(rows, path).count() == 2
    assert [r.folder for r in sinks.write_folder_partitions(rows.where("n = 1"), path).collect()] == ["a/"]
    empty = sinks.write_folder_partitions(rows.where("n > 9"), path)
    assert empty.columns == ["folder", "n"] and empty.count() == 0


def test_refreshed_folder_without_rows_loses_its_old_ones(spark, scratch):
    rows = spark.createDataFrame([("a/", 1), ("b/", 2)], "folder string, n int")
    path = f"{scratch}/refreshed"
    sinks.write_refresh(rows, rows, path, 0)
    sinks.write_refresh(rows.where("n > 9"), rows.where("n = 1"), path, 1)
    assert [tuple(r) for r in sinks.read_refreshed(spark, path, rows.schema).collect()] == [("b/", 2)]


def test_split_keeps_repeated_rows_without_ids(spark):
    rows = spark.createDataFrame([(float(n % 6), 1.0) for n in range(60)], "x double, CompliancePercentage double")
    flagged = tr.with_test_flag(rows)
    assert flagged.count() == 60
    assert flagged.where("is_test").count() == math.ceil(60 / 5)


def test_csv_returns_text_unchanged(spark, scratch):
    texts = ["", None, 'say "hi"', "back\\slash", "two\nlines", " padded ", "a,b", '""', '\\"']
    rows = spark.createDataFrame([(at, text) for at, text in enumerate(texts)], "n int, text string")
    found = sinks.write_csv(rows, f"{scratch}/csv")
    assert sorted(map(tuple, found.collect())) == list(enumerate(texts))


def test_scoring_without_a_model_fails(spark, scratch):
    with pytest.raises(training.NoModelError):
        training.model_scoring(spark, scratch)
    with pytest.raises(training.NoModelError):
        training.prediction_residuals(spark, scratch)


def test_inventory_scan_is_not_dealt_out_again(spark, scratch):
    inventory_df(spark, GOLDEN_ROWS, "s3://b/raw/2026-01-04/x.xlsx").write.parquet(f"{scratch}/fleet_inventory.parquet")
    plan = features.account_features_script_mode(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan
