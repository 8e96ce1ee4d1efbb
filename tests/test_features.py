import math

from pyspark.sql import functions as F

from inventory_rows import GOLDEN_ROWS, inventory_df
from patchscope.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_GROUPS,
    account_features,
    blanks_as_text,
    in_scope,
)
from patchscope.operators.snapshots import snapshot_account_features

# Expected features of the golden rows; pairs are (default, blanks read as 'nan').
EXPECTED = {
    "Patch_Group_Instances": {"111": 3, "222": 1, "333": (2, 3)},
    "Stopped_Instances": {"111": 1, "222": 2, "333": 0},
    "Running_Instances": {"111": 1, "222": 0, "333": 3},
    "Stopped_Instances_Percentage": {"111": 33.33, "222": 200.0, "333": 0.0},
    "Offline_Instances": {"111": (2, 1), "222": 1, "333": 0},
    "Online_Instances": {"111": 1, "222": 0, "333": 3},
    "Offline_Instances_Percentage": {"111": (66.67, 33.33), "222": 100.0, "333": 0.0},
    "Total_NonCompliance_Log_Score": {"111": math.log(4), "222": math.log(2), "333": math.log(8)},
    "Pending_Reboot_Instances": {"111": (1, 2), "222": 1, "333": 0},
    "Pending_Reboot_Percentage": {"111": (33.33, 66.67), "222": 100.0, "333": 0.0},
    "Total_Pending_Reboot_Patch_Count": {"111": 1, "222": 0, "333": 0},
    "Total_Failed_Patch_Patch_Count": {"111": 2, "222": 0, "333": 0},
    "Total_Missing_Patch_Count": {"111": 1, "222": 2, "333": 0},
    "Windows_Count": {"111": 1, "222": 1, "333": 0},
    "Linux_Count": {"111": 1, "222": 1, "333": 2},
    "Windows_Percentage": {"111": 33.33, "222": 100.0, "333": 0.0},
    "Linux_Percentage": {"111": 33.33, "222": 100.0, "333": (100.0, 66.67)},
    "Old_Instance_Count": {"111": 1, "222": None, "333": 1},
    "Old_Instance_Percentage": {"111": 33.33, "222": None, "333": (50.0, 33.33)},
}


def expected(mode: int):
    out = {}
    for feature, per_account in EXPECTED.items():
        for account, value in per_account.items():
            out.setdefault(account, {})[feature] = value[mode] if isinstance(value, tuple) else value
    return out


def check(rows, want):
    got = {r["AccountId"]: r.asDict() for r in rows}
    assert sorted(got) == sorted(want)
    for account, features in want.items():
        for name, value in features.items():
            actual = got[account][name]
            if isinstance(value, float):
                assert actual is not None and abs(actual - value) < 1e-6, (account, name, actual)
            else:
                assert actual == value, (account, name, actual)


def test_golden_features_default_mode(spark):
    rows = account_features(in_scope(inventory_df(spark, GOLDEN_ROWS))).collect()
    check(rows, expected(0))


def test_golden_features_with_blanks_as_text(spark):
    rows = account_features(blanks_as_text(in_scope(inventory_df(spark, GOLDEN_ROWS)))).collect()
    check(rows, expected(1))


def test_column_order_and_types(spark):
    df = account_features(in_scope(inventory_df(spark, GOLDEN_ROWS)))
    assert df.columns == ["AccountId", *FEATURE_COLUMNS]
    types = dict(df.dtypes)
    for name in FEATURE_COLUMNS:
        want = "double" if name.endswith(("_Percentage", "_Score")) else "bigint"
        assert types[name] == want, name


def test_fused_aggregation_equals_each_group_alone(spark):
    rows = in_scope(inventory_df(spark, GOLDEN_ROWS * 3))
    fused = {r["AccountId"]: r.asDict() for r in account_features(rows).collect()}
    for group, columns in FEATURE_GROUPS.items():
        alone = account_features(rows, groups=[group]).collect()
        for r in alone:
            for c in columns:
                assert r[c] == fused[r["AccountId"]][c], (group, c)


def test_repartitioning_changes_nothing(spark):
    rows = in_scope(inventory_df(spark, GOLDEN_ROWS * 5))
    a = sorted(map(tuple, account_features(rows).collect()))
    b = sorted(map(tuple, account_features(rows.repartition(7, "ResourceId")).collect()))
    assert a == b


def test_plan_is_one_scan_without_join_or_python(spark, scratch):
    inventory_df(spark, GOLDEN_ROWS).write.parquet(f"{scratch}/inv")
    df = account_features(in_scope(spark.read.parquet(f"{scratch}/inv")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Expand" not in plan


def test_filter_and_columns_reach_the_scan(spark, scratch):
    inventory_df(spark, GOLDEN_ROWS).write.parquet(f"{scratch}/inv")
    df = account_features(in_scope(spark.read.parquet(f"{scratch}/inv")), groups=["power_state"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(PatchGroup" in plan or "In(PatchGroup" in plan
    assert "PlatformDetails" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_per_folder_features_use_each_folders_own_denominator(spark):
    a = inventory_df(spark, GOLDEN_ROWS, "s3://b/t/raw/2026-01-04/a.xlsx")
    b = inventory_df(spark, GOLDEN_ROWS[:2], "s3://b/t/raw/2026-01-11/a.xlsx")
    rows = snapshot_account_features(a.unionByName(b)).where(F.col("AccountId") == "111").collect()
    by_folder = {r["folder"]: r for r in rows}
    assert by_folder["s3://b/t/raw/2026-01-04/"]["Patch_Group_Instances"] == 3
    assert by_folder["s3://b/t/raw/2026-01-11/"]["Patch_Group_Instances"] == 2
    assert by_folder["s3://b/t/raw/2026-01-11/"]["Stopped_Instances_Percentage"] == 50.0
