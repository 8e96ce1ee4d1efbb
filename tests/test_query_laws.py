"""Laws of the jobs whose exact output is open: estimates, split and model."""

import math
import os

import pytest
from pyspark.sql import functions as F

from patchscope.operators import training as tr
from patchscope.operators.features import FEATURE_COLUMNS, account_features, in_scope
from patchscope.plans import features, reports, training, workbooks
from patchscope.sources.tables import read_inventory


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_instances_per_account_error(spark, tables):
    approx = {r.AccountId: r.approx_instances for r in reports.approx_instances_per_account(spark, tables).collect()}
    exact = {r.AccountId: r.Patch_Group_Instances for r in features.patch_group_instances(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    within_10 = 0
    for account, n in exact.items():
        if n == 0:
            assert approx[account] == 0
        else:
            assert abs(approx[account] - n) <= 0.25 * n
            within_10 += abs(approx[account] - n) <= 0.10 * n
    assert within_10 >= 0.95 * len(exact)


def test_approx_weekly_distinct_instances_error(spark, tables):
    inventory = spark.read.parquet(os.path.join(tables, "fleet_inventory.parquet"))
    from patchscope.functions.paths import snapshot_date

    exact = {
        r.d: (r.n_rows, r.n)
        for r in inventory.groupBy(snapshot_date("source_file").alias("d"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ResourceId").alias("n"))
        .where("d IS NOT NULL")
        .collect()
    }
    got = reports.approx_weekly_distinct_instances(spark, tables).collect()
    assert {r.snapshot_date for r in got} == set(exact)
    for r in got:
        rows, n = exact[r.snapshot_date]
        assert r.n_rows == rows
        assert abs(r.approx_instances - n) <= 0.05 * n


def test_approx_percentiles_rank_rule(spark, tables):
    table = features.account_feature_table(spark, tables).collect()
    got = {r.feature: r for r in features.approx_feature_percentiles(spark, tables).collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    for name in FEATURE_COLUMNS:
        values = sorted(float(r[name]) for r in table if r[name] is not None)
        row = got[name]
        assert row.n == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1e-9


def test_split_size_and_determinism(spark, tables):
    a = training.train_test_split(spark, tables).collect()
    b = training.train_test_split(spark, tables).collect()
    n = len(a)
    assert sum(r.is_test for r in a) == math.ceil(n / 5)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_feature_matrix_and_csv_load_agree(spark, tables):
    rows = {r.AccountId: r for r in training.training_set_assembly(spark, tables).collect()}
    matrix = {r.AccountId: r for r in training.feature_matrix(spark, tables).collect()}
    loaded = {r.AccountId: r for r in training.training_table_load(spark, tables).collect()}
    assert rows.keys() == matrix.keys() == loaded.keys()
    for account, row in rows.items():
        want = [float(row[c]) for c in FEATURE_COLUMNS]
        assert matrix[account].features == want
        assert loaded[account].features == pytest.approx(want)
        assert matrix[account].label == loaded[account].label == row.CompliancePercentage


def test_training_scoring_and_residual_laws(spark, tables):
    metrics = training.compliance_model_training(spark, tables).first()
    n = training.training_set_assembly(spark, tables).count()
    assert metrics.n_train + metrics.n_test == n and metrics.n_test == math.ceil(n / 5)
    residuals = training.prediction_residuals(spark, tables).collect()
    assert len(residuals) == metrics.n_test
    mae = sum(abs(r.residual) for r in residuals) / len(residuals)
    rmse = math.sqrt(sum(r.residual ** 2 for r in residuals) / len(residuals))
    assert mae == pytest.approx(metrics.mae) and rmse == pytest.approx(metrics.rmse)
    split = {r.AccountId: r.is_test for r in training.train_test_split(spark, tables).collect()}
    labels = [r.CompliancePercentage for r in training.training_set_assembly(spark, tables).collect()
              if not split[r.AccountId]]
    scores = training.model_scoring(spark, tables).collect()
    again = training.model_scoring(spark, tables).collect()
    assert sorted(map(tuple, scores)) == sorted(map(tuple, again))
    accounts = {r.AccountId for r in features.account_feature_table(spark, tables).collect()}
    assert {r.AccountId for r in scores} == accounts
    assert all(min(labels) - 1e-9 <= r.prediction <= max(labels) + 1e-9 for r in scores)


def test_workbook_features_equal_features_of_ingested_rows(spark, tables):
    rows = workbooks.workbook_ingest(spark, tables)
    folder = F.regexp_extract("source_file", "^(.*/)", 1)
    want = account_features(in_scope(rows).withColumn("folder", folder), keys=("folder", "AccountId"))
    got = workbooks.workbook_to_features(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_missing_required_column_fails_before_work(spark, scratch, tables):
    from patchscope.sources.tables import MissingColumnsError

    inventory = spark.read.parquet(os.path.join(tables, "fleet_inventory.parquet")).drop("Uptime")
    inventory.write.parquet(f"{scratch}/fleet_inventory.parquet")
    with pytest.raises(MissingColumnsError):
        read_inventory(spark, scratch)
    with pytest.raises(MissingColumnsError):
        features.account_features(spark, scratch, out=f"{scratch}/out")
