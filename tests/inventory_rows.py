"""Small hand-made inventories for tests (made up for the tests)."""

from __future__ import annotations

INVENTORY_COLUMNS = [
    "AccountId",
    "ResourceId",
    "PatchGroup",
    "EC2State",
    "ssm_ping_status",
    "TotalNonCompliantCount",
    "InstalledPendingReboot",
    "FailedPatch",
    "MissingPatch",
    "PlatformDetails",
    "Uptime",
]

PENDING = "[{'State': 'InstalledPendingReboot', 'InstalledTime': datetime.datetime(2024, 1, 2, 3, 4, tzinfo=tzlocal())}, {'State': 'Installed'}]"

GOLDEN_ROWS = [
    ["111", "i-1", "sat_22:00", " Running ", "Online", "0", "[]", "[]", "[]", "Linux/UNIX", "365 days"],
    ["111", "i-2", "sat_22:00_rollingreboot", "STOPPED", "ConnectionLost", "3", PENDING,
     "[{'State': 'Failed'}, {'State': ' FAILED '}]", "[{'State': 'Missing'}]", "Windows", "366 days"],
    ["111", "i-3", "sat_22:00", "terminated", None, "abc", None, None, "[{'State': 'Missing'", None, None],
    ["222", "i-4", "sat_22:00", "stopped", " ", None, "[ ]", "[]", "[]", "windows with SQL Server", "1 day"],
    ["222", "i-4", "sat_22:00", "stopped", "Inactive", "1", "[]", "[{'State': 'Missing'}]",
     "[{'State': 'Missing'}, {'State': 'missing'}]", "Red Hat Enterprise Linux", None],
    ["333", "i-5", "sat_22:00", "running", "Online", "7", "[]", "[]", "[]", "Linux/UNIX", "800 days"],
    ["333", "i-6", "sat_22:00", "running", "Online", "0", "[]", "[]", "[]", "Ubuntu Pro", "10 days"],
    ["333", None, "sat_22:00", "running", "Online", "0", "[]", "[]", "[]", "Linux/UNIX", "20 days"],
    ["444", "i-7", "SAT_22:00", "stopped", "Online", "9", "[]", "[]", "[]", "Windows", "900 days"],
    ["444", "i-8", None, "stopped", "Online", "9", "[]", "[]", "[]", "Windows", "900 days"],
]


def inventory_df(spark, rows, source_file="s3://b/team/raw/2026-01-04/a.xlsx"):
    schema = ", ".join(f"{c} string" for c in INVENTORY_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F

    return df.withColumn("source_file", F.lit(source_file)).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2026-01-04 10:00:00"))
    )
