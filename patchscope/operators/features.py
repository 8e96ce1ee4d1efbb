"""The 19 patch-compliance features per account, as one aggregation.

Each feature group is a list of aggregate columns over the in-scope rows, so
any selection of groups runs as a single ``groupBy(keys).agg(...)``: one
scan, a partial aggregation before each shuffle, and no joins. The exact
distinct instance count ``N`` (the denominator of every percentage) is the
only distinct aggregate, so Spark plans it as a two-level aggregation, first
on ``(keys, ResourceId)`` and then on ``keys``. A hot account is therefore
spread over many tasks by its instance ids before it is collapsed.

Counts count rows, repeats included, while ``N`` counts distinct instances,
so a percentage can pass 100; each percentage divides by the same group's
own ``N``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.functions.cells import OLD_AFTER_DAYS, lenient_number, log_term, uptime_days
from patchscope.functions.patches import PATCH_LIST_STATES, patch_count
from patchscope.functions.stats import pct
from patchscope.functions.text import norm, strip

#: Patch groups whose instances are in scope, compared as exact text.
IN_SCOPE_GROUPS = ("sat_22:00", "sat_22:00_rollingreboot")

#: Output columns, in table order.
FEATURE_COLUMNS = [
    "Patch_Group_Instances",
    "Stopped_Instances",
    "Running_Instances",
    "Stopped_Instances_Percentage",
    "Offline_Instances",
    "Online_Instances",
    "Offline_Instances_Percentage",
    "Total_NonCompliance_Log_Score",
    "Pending_Reboot_Instances",
    "Pending_Reboot_Percentage",
    "Total_Pending_Reboot_Patch_Count",
    "Total_Failed_Patch_Patch_Count",
    "Total_Missing_Patch_Count",
    "Windows_Count",
    "Linux_Count",
    "Windows_Percentage",
    "Linux_Percentage",
    "Old_Instance_Count",
    "Old_Instance_Percentage",
]

#: Feature groups and the columns each of them yields.
FEATURE_GROUPS = {
    "instances": ["Patch_Group_Instances"],
    "power_state": ["Stopped_Instances", "Running_Instances", "Stopped_Instances_Percentage"],
    "agent_status": ["Offline_Instances", "Online_Instances", "Offline_Instances_Percentage"],
    "noncompliance": ["Total_NonCompliance_Log_Score"],
    "pending_reboot": ["Pending_Reboot_Instances", "Pending_Reboot_Percentage"],
    "pending_patches": ["Total_Pending_Reboot_Patch_Count"],
    "failed_patches": ["Total_Failed_Patch_Patch_Count"],
    "missing_patches": ["Total_Missing_Patch_Count"],
    "os_family": ["Windows_Count", "Linux_Count", "Windows_Percentage", "Linux_Percentage"],
    "old_instances": ["Old_Instance_Count", "Old_Instance_Percentage"],
}

PERCENTAGE_COLUMNS = [c for c in FEATURE_COLUMNS if c.endswith("_Percentage")]

_N = "Patch_Group_Instances"


def in_scope_flag(groups: Sequence[str] = IN_SCOPE_GROUPS) -> Column:
    """True for rows whose ``PatchGroup`` is one of ``groups`` exactly."""
    return F.coalesce(F.col("PatchGroup").isin(list(groups)), F.lit(False))


def in_scope(df: DataFrame, groups: Sequence[str] = IN_SCOPE_GROUPS) -> DataFrame:
    """Rows of the patch groups in scope; case, spaces and null matter."""
    return df.where(F.col("PatchGroup").isin(list(groups)))


def blanks_as_text(df: DataFrame) -> DataFrame:
    """Turn every null text cell into the text ``'nan'``.

    This is how a spreadsheet script that casts all cells to text before
    computing features sees blank cells: a blank id becomes a real id, a
    blank reboot cell counts as pending and a blank agent status as neither
    online nor offline.
    """
    text_columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna("nan", subset=text_columns)


def is_stopped() -> Column:
    return norm("EC2State") == "stopped"


def is_running() -> Column:
    return norm("EC2State") == "running"


def is_offline() -> Column:
    return norm(F.coalesce(F.col("ssm_ping_status"), F.lit(""))).isin("connectionlost", "")


def is_online() -> Column:
    return norm("ssm_ping_status") == "online"


def is_pending_reboot() -> Column:
    """A text test: anything but null, ``''`` and ``'[]'`` is pending."""
    return ~strip(F.coalesce(F.col("InstalledPendingReboot"), F.lit(""))).isin("", "[]")


def is_windows() -> Column:
    return F.coalesce(F.lower(F.col("PlatformDetails")).contains("windows"), F.lit(False))


def is_linux() -> Column:
    return F.coalesce(F.lower(F.col("PlatformDetails")).contains("linux"), F.lit(False))


def _aggregates(groups: Iterable[str], old_after_days: int) -> list[Column]:
    wanted = set(groups)
    aggs = [F.count_distinct("ResourceId").alias(_N)]
    if "power_state" in wanted:
        aggs += [
            F.count_if(is_stopped()).alias("Stopped_Instances"),
            F.count_if(is_running()).alias("Running_Instances"),
        ]
    if "agent_status" in wanted:
        aggs += [
            F.count_if(is_offline()).alias("Offline_Instances"),
            F.count_if(is_online()).alias("Online_Instances"),
        ]
    if "noncompliance" in wanted:
        term = log_term(lenient_number("TotalNonCompliantCount"))
        aggs.append(
            F.coalesce(F.sum(term), F.lit(0.0)).alias("Total_NonCompliance_Log_Score")
        )
    if "pending_reboot" in wanted:
        aggs.append(F.count_if(is_pending_reboot()).alias("Pending_Reboot_Instances"))
    patch_totals = {
        "pending_patches": ("InstalledPendingReboot", "Total_Pending_Reboot_Patch_Count"),
        "failed_patches": ("FailedPatch", "Total_Failed_Patch_Patch_Count"),
        "missing_patches": ("MissingPatch", "Total_Missing_Patch_Count"),
    }
    for group, (column, name) in patch_totals.items():
        if group in wanted:
            count = patch_count(column, PATCH_LIST_STATES[column])
            aggs.append(F.coalesce(F.sum(count), F.lit(0)).cast("long").alias(name))
    if "os_family" in wanted:
        aggs += [
            F.count_if(is_windows()).alias("Windows_Count"),
            F.count_if(is_linux()).alias("Linux_Count"),
        ]
    if "old_instances" in wanted:
        days = uptime_days("Uptime")
        old = F.when(days.isNotNull(), (days > old_after_days).cast("long"))
        aggs.append(F.sum(old).alias("Old_Instance_Count"))
    return aggs


def _percentages() -> dict[str, Column]:
    return {
        "Stopped_Instances_Percentage": pct(F.col("Stopped_Instances"), F.col(_N)),
        "Offline_Instances_Percentage": pct(F.col("Offline_Instances"), F.col(_N)),
        "Pending_Reboot_Percentage": pct(F.col("Pending_Reboot_Instances"), F.col(_N)),
        "Windows_Percentage": pct(F.col("Windows_Count"), F.col(_N)),
        "Linux_Percentage": pct(F.col("Linux_Count"), F.col(_N)),
        "Old_Instance_Percentage": pct(F.col("Old_Instance_Count"), F.col(_N)),
    }


def feature_columns(groups: Iterable[str]) -> list[str]:
    wanted = set(groups)
    names = {c for g in wanted for c in FEATURE_GROUPS[g]}
    return [c for c in FEATURE_COLUMNS if c in names]


def account_features(
    df: DataFrame,
    keys: Sequence[str] = ("AccountId",),
    groups: Iterable[str] = tuple(FEATURE_GROUPS),
    old_after_days: int = OLD_AFTER_DAYS,
) -> DataFrame:
    """Feature ``groups`` per ``keys`` over the rows of ``df``.

    ``df`` holds the rows to count, normally :func:`in_scope` rows. Rows
    with a null key are dropped. The result has ``keys`` followed by the
    selected feature columns in table order.
    """
    groups = list(groups)
    keys = list(keys)
    rows = df.where(F.col(keys[-1]).isNotNull()) if keys else df
    for key in keys[:-1]:
        rows = rows.where(F.col(key).isNotNull())
    aggregated = rows.groupBy(*keys).agg(*_aggregates(groups, old_after_days))
    percentages = _percentages()
    out = [F.col(k) for k in keys]
    for name in feature_columns(groups):
        out.append(percentages[name].alias(name) if name in percentages else F.col(name))
    return aggregated.select(*out)
