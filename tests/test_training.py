import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from patchscope.operators import training as tr
from patchscope.operators.features import FEATURE_COLUMNS
from patchscope.plans.training import fit_and_evaluate, load_training_csv, train_from_csv
from patchscope.sources.sinks import write_csv
from patchscope.sources.tables import MissingColumnsError

SMALL_FOREST = {"numTrees": 10, "maxDepth": 5}


def training_rows(spark, n, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        values = [float(v) for v in rng.integers(0, 20, len(FEATURE_COLUMNS))]
        label = float(min(100.0, max(0.0, 100 - 3 * values[4] - values[1])))
        rows.append([f"{i:012d}", f"name {i}", *values, label])
    schema = ", ".join(
        ["AccountId string", "AccountName string"]
        + [f"{c} double" for c in FEATURE_COLUMNS]
        + ["CompliancePercentage double"]
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("n", [0, 1, 2, 5, 10, 33, 101])
def test_split_has_exactly_ceil_fifth_test_rows(spark, n):
    df = training_rows(spark, n) if n else training_rows(spark, 1).limit(0)
    flagged = tr.with_test_flag(df).collect()
    assert len(flagged) == n
    assert sum(r.is_test for r in flagged) == math.ceil(n / 5)


def test_split_ignores_partitioning_and_order(spark):
    df = training_rows(spark, 240)
    a = {r.AccountId for r in tr.with_test_flag(df).where("is_test").collect()}
    b = {r.AccountId for r in tr.with_test_flag(df.repartition(5).orderBy(F.rand(1))).where("is_test").collect()}
    c = {r.AccountId for r in tr.with_test_flag(df, seed=7).where("is_test").collect()}
    assert a == b and len(a) == 48
    assert a != c


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(1)
    y = rng.uniform(0, 100, 50)
    p = y + rng.normal(0, 5, 50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    row = tr.holdout_metrics(df).first()
    assert row.n == 50
    assert abs(row.mae - np.mean(np.abs(y - p))) < 1e-9
    assert abs(row.rmse - np.sqrt(np.mean((y - p) ** 2))) < 1e-9
    r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    assert abs(row.r2 - r2) < 1e-9


def test_r2_guards(spark):
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "label double, prediction double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "label double, prediction double")
    single = spark.createDataFrame([(5.0, 1.0)], "label double, prediction double")
    empty = single.limit(0)
    assert tr.holdout_metrics(const).first().r2 == 1.0
    assert tr.holdout_metrics(off).first().r2 == 0.0
    assert tr.holdout_metrics(single).first().r2 is None
    row = tr.holdout_metrics(empty).first()
    assert row.n == 0 and row.mae is None and row.rmse is None and row.r2 is None


def test_training_set_rejects_ambiguous_labels(spark):
    features = spark.createDataFrame(
        [("a", 1, None), ("b", 2, 4.0), ("c", 3, 1.0), ("d", 4, 2.0)],
        "AccountId string, Patch_Group_Instances long, Old_Instance_Percentage double",
    )
    for c in FEATURE_COLUMNS:
        if c not in features.columns:
            features = features.withColumn(c, F.lit(None).cast("double" if "Percentage" in c else "long"))
    labels = spark.createDataFrame(
        [("a", "A", 50.0), ("b", "B", 60.0), ("b", "B", 60.0), ("c", "C", None), ("c", "C2", 70.0),
         ("d ", "D", 80.0)],
        "AccountId string, AccountName string, CompliancePercentage double",
    )
    rows, rejected = tr.training_set(features, labels)
    got = {r.AccountId: r for r in rows.collect()}
    assert sorted(got) == ["a", "c"]
    assert got["a"].Old_Instance_Percentage == 0.0 and got["c"].AccountName == "C2"
    assert [tuple(r) for r in rejected.collect()] == [("b", 2)]
    with pytest.raises(MissingColumnsError):
        tr.training_set(features, labels.drop("CompliancePercentage"))


def test_forest_beats_the_mean_and_reloads_identically(spark, scratch):
    df = training_rows(spark, 200)
    metrics, model, scored = fit_and_evaluate(df, f"{scratch}/model", SMALL_FOREST)
    assert metrics["n_train"] == 160 and metrics["n_test"] == 40
    assert metrics["r2"] > 0.5
    labels = [r.CompliancePercentage for r in df.collect()]
    preds = [r.prediction for r in scored.collect()]
    assert min(labels) - 1e-9 <= min(preds) and max(preds) <= max(labels) + 1e-9
    from pyspark.ml import PipelineModel

    again = tr.score(PipelineModel.load(f"{scratch}/model"), df.limit(20))
    first = tr.score(model, df.limit(20))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_forest_in_groups_has_all_trees_whatever_the_partitions(spark, scratch, monkeypatch):
    from pyspark.ml import PipelineModel

    monkeypatch.setattr(tr, "TREES_PER_GROUP", 4)
    monkeypatch.setattr(tr, "WORK_PER_GROUP", 0)
    df = training_rows(spark, 60)
    models = [tr.fit_forest(df.repartition(parts), FEATURE_COLUMNS, SMALL_FOREST) for parts in (1, 5)]
    forests = models[0].stages[1:-1]
    assert [forest.getNumTrees for forest in forests] == [3, 3, 4]
    assert len({tree.toDebugString.split("\n", 1)[1] for forest in forests for tree in forest.trees}) == 10

    models[0].write().save(f"{scratch}/model")
    scored = [sorted(map(tuple, tr.score(m, df).collect())) for m in (*models, PipelineModel.load(f"{scratch}/model"))]
    assert scored[0] == scored[1] == scored[2]
    row = models[0].transform(df.select(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])).first()
    by_tree = [tree.predict(row._features) for forest in forests for tree in forest.trees]
    assert row.prediction == pytest.approx(sum(by_tree) / 10)


def test_reference_forest_settings():
    assert tr.FOREST_SETTINGS["numTrees"] == 300
    assert tr.FOREST_SETTINGS["maxDepth"] == 20
    assert tr.FOREST_SETTINGS["featureSubsetStrategy"] == "all"
    pipeline = tr.forest_pipeline(FEATURE_COLUMNS)
    forest = pipeline.getStages()[1]
    assert forest.getSeed() == 42 and forest.getBootstrap()


def test_training_csv_round_trip_keeps_ids_and_order(spark, scratch):
    df = training_rows(spark, 12)
    df.write.option("header", "true").csv(f"{scratch}/t")
    loaded = load_training_csv(spark, f"{scratch}/t")
    want = {r.AccountId: r for r in tr.feature_matrix(df).collect()}
    for r in loaded.collect():
        assert r.AccountId in want and r.features == want[r.AccountId].features
        assert r.label == want[r.AccountId].label
    df.drop("CompliancePercentage").write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(MissingColumnsError):
        load_training_csv(spark, f"{scratch}/bad")


def test_inventory_to_model_runs_each_raw_folder(spark, scratch):
    from pyspark.ml import PipelineModel

    from inventory_rows import inventory_df
    from patchscope.plans.training import inventory_to_model

    def rows(accounts, per_account=2):
        return [
            [a, f"i-{a}-{k}", "sat_22:00", "running", "Online", str(k), "[]", "[]",
             "[{'State': 'Missing'}]" * (k % 2) or "[]", "Linux/UNIX", f"{10 * k} days"]
            for a in accounts for k in range(per_account)
        ]

    first = "s3://b/team/raw/2026-01-04/"
    second = "s3://b/team/raw/2026-01-11/"
    unlabeled = "s3://b/team/raw/2026-01-18/"
    out_of_scope = rows(["a9"])
    out_of_scope[0][2] = "sun_02:00"
    inventory = (
        inventory_df(spark, rows(["a1", "a2", "a3", "a4", "a5", "a6"]), first + "inv.xlsx")
        .union(inventory_df(spark, rows(["a1", "a2"]) + out_of_scope[:1], second + "inv.xlsx"))
        .union(inventory_df(spark, rows(["a7"]), unlabeled + "inv.xlsx"))
        .union(inventory_df(spark, rows(["a1", "a8"]), "s3://b/team/misc/2026-01-04/inv.xlsx"))
    )
    labels = spark.createDataFrame(
        [(f"a{i}", f"account {i}", 10.0 * i) for i in range(1, 6)] + [("a8", "account 8", 50.0)],
        "AccountId string, AccountName string, CompliancePercentage double",
    )
    tables = f"{scratch}/tables"
    inventory.write.parquet(f"{tables}/fleet_inventory.parquet")
    labels.write.parquet(f"{tables}/compliance_labels.parquet")

    out = f"{scratch}/out"
    result = inventory_to_model(spark, tables, out=out, parallel_runs=2, settings=SMALL_FOREST)
    got = {r.InputData: r for r in result.collect()}
    assert sorted(got) == [first, second, unlabeled]
    assert (got[first].n_accounts, got[first].n_labeled) == (6, 5)
    assert (got[first].n_train, got[first].n_test) == (4, 1)
    assert (got[second].n_accounts, got[second].n_labeled) == (2, 2)
    assert (got[second].n_train, got[second].n_test) == (1, 1)
    assert (got[unlabeled].n_accounts, got[unlabeled].n_labeled) == (1, 0)
    assert got[unlabeled].mae is None

    processed = f"{out}/s3/b/team/processed/2026-01-04/"
    snapshot = spark.read.parquet(f"{processed}snapshot")
    assert snapshot.count() == 12 and "folder" not in snapshot.columns
    model = PipelineModel.load(f"{processed}model/")
    assert model.stages[-1].getNumTrees == SMALL_FOREST["numTrees"]


def test_training_from_csv_without_ids(spark, scratch):
    rows = training_rows(spark, 30).drop("AccountId", "AccountName")
    table = rows.unionByName(rows)  # every row twice
    write_csv(table, f"{scratch}/table")
    found = train_from_csv(spark, f"{scratch}/table", f"{scratch}/out", SMALL_FOREST).first()
    assert (found.n_rows, found.n_features, found.n_train, found.n_test) == (60, len(FEATURE_COLUMNS), 48, 12)

    scored = spark.read.parquet(f"{scratch}/out/test_predictions")
    again = tr.holdout_metrics(scored).first()
    assert found.mae == pytest.approx(again.mae) and found.r2 == pytest.approx(again.r2)
    assert scored.columns == ["label", "prediction"]

    # Another order of rows, files and columns gives the same test rows.
    write_csv(table.select(*reversed(table.columns)).repartition(7), f"{scratch}/other")
    train_from_csv(spark, f"{scratch}/other", f"{scratch}/out2", SMALL_FOREST)
    labels = [sorted(r.label for r in spark.read.parquet(f"{scratch}/{out}/test_predictions").collect()) for out in ("out", "out2")]
    assert labels[0] == labels[1]


def test_no_model_survives_a_run_without_rows(spark, scratch):
    write_csv(training_rows(spark, 12), f"{scratch}/table")
    train_from_csv(spark, f"{scratch}/table", f"{scratch}/out", SMALL_FOREST)
    PipelineModel.load(f"{scratch}/out/model")
    write_csv(training_rows(spark, 1), f"{scratch}/table")
    found = train_from_csv(spark, f"{scratch}/table", f"{scratch}/out", SMALL_FOREST).first()
    assert (found.n_rows, found.n_train, found.n_test, found.mae) == (1, 0, 1, None)
    assert not os.path.exists(f"{scratch}/out/model/metadata")
    assert spark.read.parquet(f"{scratch}/out/test_predictions").count() == 0
    write_csv(training_rows(spark, 3).drop("CompliancePercentage"), f"{scratch}/table")
    with pytest.raises(MissingColumnsError):
        train_from_csv(spark, f"{scratch}/table", f"{scratch}/out", SMALL_FOREST)
