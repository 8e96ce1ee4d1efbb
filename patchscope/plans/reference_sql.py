"""Reference SQL (DuckDB) stating what several jobs return.

Each constant is a standalone query over the tables registered as views
under their names (``fleet_inventory``, ``compliance_labels``,
``arrival_events``, ``workbook_files``). They restate the job definitions
in plain SQL so tests can compare the Spark plans against an independent
engine. Patch-list decoding has no SQL counterpart and is checked against a
Python reference instead.
"""

from __future__ import annotations

from patchscope.operators.features import FEATURE_COLUMNS
from patchscope.operators.snapshots import WORSENING_FEATURES

# Unicode white space, as code points.
_SPACES = [*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_WS_SQL = " || ".join(f"chr({code})" for code in _SPACES)
_WS_CLASS = "".join(f"\\x{{{code:x}}}" for code in _SPACES)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS_SQL})"


def _norm(expr: str) -> str:
    return f"lower({_strip(expr)})"


def _pct(count: str, n: str) -> str:
    return f"CASE WHEN {n} = 0 THEN NULL ELSE round_even((({count})::DOUBLE / {n}) * 100 * 100, 0) / 100 END"


_IN_SCOPE = "PatchGroup IN ('sat_22:00', 'sat_22:00_rollingreboot')"
_UPTIME = f"(?i)^([+-]?[0-9]+)[{_WS_CLASS}]*days$"
_DAYS = (
    f"CASE WHEN regexp_matches({_strip('Uptime')}, '{_UPTIME}') "
    f"THEN TRY_CAST(regexp_extract({_strip('Uptime')}, '{_UPTIME}', 1) AS BIGINT) END"
)
_DECIMAL = r"(?i)^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[-+]?[0-9]+)?$"
_NUMBER = (
    f"CASE WHEN regexp_matches({_strip('TotalNonCompliantCount')}, '{_DECIMAL}') "
    f"THEN TRY_CAST({_strip('TotalNonCompliantCount')} AS DOUBLE) END"
)
_OFFLINE = _norm("coalesce(ssm_ping_status, '')") + " IN ('connectionlost', '')"
_FOLDER = "regexp_extract(source_file, '^(.*/)', 1)"
_SNAPSHOT_DATE = (
    "TRY_CAST(list_filter(string_split(source_file, '/'), "
    "lambda s: regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(s AS DATE) IS NOT NULL)[1] AS DATE)"
)

STOPPED_INSTANCE_SHARE_SQL = f"""
SELECT AccountId,
       CAST(coalesce(count_if({_norm('EC2State')} = 'stopped'), 0) AS BIGINT) AS Stopped_Instances,
       CAST(coalesce(count_if({_norm('EC2State')} = 'running'), 0) AS BIGINT) AS Running_Instances,
       {_pct(f"coalesce(count_if({_norm('EC2State')} = 'stopped'), 0)", 'count(DISTINCT ResourceId)')} AS Stopped_Instances_Percentage
FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL GROUP BY AccountId
"""

SSM_OFFLINE_SHARE_SQL = f"""
SELECT AccountId,
       CAST(coalesce(count_if({_OFFLINE}), 0) AS BIGINT) AS Offline_Instances,
       CAST(coalesce(count_if({_norm('ssm_ping_status')} = 'online'), 0) AS BIGINT) AS Online_Instances,
       {_pct(f"coalesce(count_if({_OFFLINE}), 0)", 'count(DISTINCT ResourceId)')} AS Offline_Instances_Percentage
FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL GROUP BY AccountId
"""

PATCH_GROUP_INSTANCES_SQL = f"""
SELECT AccountId, CAST(count(DISTINCT ResourceId) AS BIGINT) AS Patch_Group_Instances
FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL GROUP BY AccountId
"""

NONCOMPLIANCE_LOG_SCORE_SQL = f"""
SELECT AccountId,
       coalesce(sum(CASE WHEN n > -1 THEN ln(1 + n) END), 0.0) AS Total_NonCompliance_Log_Score
FROM (SELECT AccountId, {_NUMBER} AS n FROM fleet_inventory
      WHERE {_IN_SCOPE} AND AccountId IS NOT NULL)
GROUP BY AccountId
"""

_PENDING = _strip("coalesce(InstalledPendingReboot, '')") + " NOT IN ('', '[]')"

PENDING_REBOOT_SHARE_SQL = f"""
SELECT AccountId,
       CAST(coalesce(count_if({_PENDING}), 0) AS BIGINT) AS Pending_Reboot_Instances,
       {_pct(f"coalesce(count_if({_PENDING}), 0)", 'count(DISTINCT ResourceId)')} AS Pending_Reboot_Percentage
FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL GROUP BY AccountId
"""

_WIN = "coalesce(contains(lower(PlatformDetails), 'windows'), false)"
_LIN = "coalesce(contains(lower(PlatformDetails), 'linux'), false)"

OS_FAMILY_SHARE_SQL = f"""
SELECT AccountId,
       CAST(coalesce(count_if({_WIN}), 0) AS BIGINT) AS Windows_Count,
       CAST(coalesce(count_if({_LIN}), 0) AS BIGINT) AS Linux_Count,
       {_pct(f"coalesce(count_if({_WIN}), 0)", 'count(DISTINCT ResourceId)')} AS Windows_Percentage,
       {_pct(f"coalesce(count_if({_LIN}), 0)", 'count(DISTINCT ResourceId)')} AS Linux_Percentage
FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL GROUP BY AccountId
"""

OLD_INSTANCE_SHARE_SQL = f"""
WITH rows AS (
  SELECT AccountId, ResourceId, {_DAYS} AS days FROM fleet_inventory
  WHERE {_IN_SCOPE} AND AccountId IS NOT NULL
), per AS (
  SELECT AccountId, count(DISTINCT ResourceId) AS n,
         coalesce(count_if(days IS NOT NULL), 0) AS aged,
         coalesce(count_if(days > 365), 0) AS old
  FROM rows GROUP BY AccountId
)
SELECT AccountId, CAST(old AS BIGINT) AS Old_Instance_Count,
       {_pct('old', 'n')} AS Old_Instance_Percentage
FROM per WHERE aged > 0
"""

IN_SCOPE_SNAPSHOT_SQL = f"SELECT * FROM fleet_inventory WHERE {_IN_SCOPE}"

PATCH_GROUP_CENSUS_SQL = f"""
SELECT PatchGroup, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT ResourceId) AS BIGINT) AS n_instances,
       CAST(count(DISTINCT AccountId) AS BIGINT) AS n_accounts,
       coalesce({_IN_SCOPE}, false) AS in_scope,
       {_norm('PatchGroup')} AS normalized
FROM fleet_inventory GROUP BY PatchGroup
"""

UPTIME_PARSE_SQL = f"""
SELECT Uptime, n_rows, days AS uptime_days, days > 365 AS is_old FROM (
  SELECT Uptime, CAST(count(*) AS BIGINT) AS n_rows, {_DAYS} AS days
  FROM fleet_inventory GROUP BY Uptime)
"""

NONCOMPLIANT_COUNT_PARSE_SQL = f"""
SELECT TotalNonCompliantCount, n_rows, number,
       CASE WHEN number > -1 THEN ln(1 + number) END AS log_term FROM (
  SELECT TotalNonCompliantCount, CAST(count(*) AS BIGINT) AS n_rows, {_NUMBER} AS number
  FROM fleet_inventory GROUP BY TotalNonCompliantCount)
"""

INSTANCE_FLAGS_SQL = f"""
SELECT source_file, AccountId, ResourceId,
       coalesce({_IN_SCOPE}, false) AS in_scope,
       {_norm('EC2State')} AS state,
       coalesce({_norm('EC2State')} = 'stopped', false) AS is_stopped,
       coalesce({_norm('EC2State')} = 'running', false) AS is_running,
       {_OFFLINE} AS is_offline,
       coalesce({_norm('ssm_ping_status')} = 'online', false) AS is_online,
       {_PENDING} AS pending_reboot,
       {_WIN} AS is_windows,
       {_LIN} AS is_linux,
       {_DAYS} AS uptime_days,
       ({_DAYS}) > 365 AS is_old
FROM fleet_inventory
"""

RESOURCE_ACCOUNT_CONFLICTS_SQL = """
SELECT ResourceId, CAST(count(DISTINCT AccountId) AS BIGINT) AS n_accounts,
       list_sort(list_distinct(list(AccountId) FILTER (WHERE AccountId IS NOT NULL))) AS accounts,
       CAST(count(*) AS BIGINT) AS n_rows
FROM fleet_inventory WHERE ResourceId IS NOT NULL
GROUP BY ResourceId HAVING count(DISTINCT AccountId) >= 2
"""

DUPLICATE_INSTANCES_SQL = f"""
WITH rows AS (
  SELECT {_FOLDER} AS folder, ResourceId, source_file,
         md5(CAST(row(AccountId, ResourceId, PatchGroup, EC2State, ssm_ping_status,
             TotalNonCompliantCount, InstalledPendingReboot, FailedPatch, MissingPatch,
             PlatformDetails, Uptime, InstanceType, Region, InstanceName, ImageId,
             PrivateIpAddress, LaunchTime, LastPingDateTime, Tags) AS VARCHAR)) AS fp
  FROM fleet_inventory WHERE ResourceId IS NOT NULL
)
SELECT folder, ResourceId, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(count(DISTINCT fp) AS BIGINT) AS n_variants
FROM rows GROUP BY folder, ResourceId HAVING count(*) > 1
"""

OLD_INSTANCE_LIST_SQL = f"""
SELECT folder, AccountId, ResourceId, max(days) AS uptime_days FROM (
  SELECT {_FOLDER} AS folder, AccountId, ResourceId, {_DAYS} AS days
  FROM fleet_inventory
  WHERE {_IN_SCOPE} AND AccountId IS NOT NULL AND ResourceId IS NOT NULL)
WHERE days > 365 GROUP BY folder, AccountId, ResourceId
"""

OFFLINE_INSTANCE_LIST_SQL = f"""
SELECT {_FOLDER} AS folder, AccountId, ResourceId, CAST(count(*) AS BIGINT) AS n_rows,
       max(LastPingDateTime) AS last_ping
FROM fleet_inventory
WHERE {_IN_SCOPE} AND AccountId IS NOT NULL AND ResourceId IS NOT NULL AND {_OFFLINE}
GROUP BY 1, 2, 3
"""

LATE_INVENTORY_FILES_SQL = f"""
WITH files AS (
  SELECT source_file, min(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS n_rows
  FROM fleet_inventory GROUP BY source_file
), dated AS (
  SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM files
)
SELECT source_file, snapshot_date, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late,
       n_rows
FROM dated
WHERE floor((epoch_us(loaded_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000.0) > 1
"""

FOLDER_ROW_COUNTS_SQL = f"""
SELECT {_FOLDER} AS folder, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(count(DISTINCT AccountId) AS BIGINT) AS n_accounts,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fleet_inventory GROUP BY 1
"""

_ROUTED = """
WITH msgs AS (
  SELECT message_id, min(received_at) AS received_at,
         arg_min(Records, received_at) AS Records
  FROM arrival_events GROUP BY message_id
), recs AS (
  SELECT message_id, received_at, CAST(i - 1 AS INTEGER) AS record_index, Records[i] AS r
  FROM msgs, range(1, len(coalesce(Records, [])) + 1) t(i)
), keyed AS (
  SELECT message_id, received_at, record_index, r.eventName AS event_name,
         r.s3.bucket.name AS bucket, url_decode(replace(r.s3.object.key, '+', ' ')) AS object_key
  FROM recs
), foldered AS (
  SELECT *, regexp_extract(object_key, '^(.*/)', 1) AS folder FROM keyed
), routed AS (
  SELECT message_id, record_index, event_name, bucket, object_key, received_at,
         's3://' || bucket || '/' || folder AS InputData,
         list_contains(string_split(folder, '/'), 'raw') AS raw_ok,
         CASE WHEN list_contains(string_split(folder, '/'), 'raw') THEN
           's3://' || bucket || '/' || array_to_string(
             list_transform(string_split(folder, '/'), lambda s: CASE WHEN s = 'raw' THEN 'processed' ELSE s END), '/')
         END AS ProcessedOutput
  FROM foldered
)
"""

ARRIVAL_ROUTING_SQL = _ROUTED + """
SELECT message_id, record_index, event_name, bucket, object_key, InputData, raw_ok,
       ProcessedOutput, ProcessedOutput || 'model/' AS ModelOutput
FROM routed
"""

ARRIVAL_RUN_REQUESTS_SQL = _ROUTED + """
SELECT InputData, any_value(ProcessedOutput) AS ProcessedOutput,
       any_value(ProcessedOutput) || 'model/' AS ModelOutput,
       CAST(count(DISTINCT object_key) AS BIGINT) AS n_objects,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM routed WHERE raw_ok GROUP BY InputData
"""

LEGACY_PATH_ROUTING_SQL = """
WITH msgs AS (
  SELECT message_id, arg_min(Records, received_at) AS Records
  FROM arrival_events GROUP BY message_id
), firsts AS (
  SELECT message_id, Records[1].s3.bucket.name AS bucket, Records[1].s3.object.key AS k
  FROM msgs WHERE len(coalesce(Records, [])) > 0
), parts AS (
  SELECT message_id, bucket, k, strpos(k, '/') > 0 AS has_slash,
         CASE WHEN strpos(k, '/') > 0 THEN regexp_extract(k, '^(.*)/', 1) ELSE '' END AS dir
  FROM firsts
)
SELECT message_id,
       's3://' || bucket || '/' || CASE WHEN has_slash THEN dir ELSE k END || '/' AS InputData,
       's3://' || bucket || '/' || replace(dir, '/raw/', '/processed/') || '/' AS ProcessedOutput,
       's3://' || bucket || '/' || CASE WHEN has_slash THEN dir ELSE k END || '/' || '/model/' AS ModelOutput
FROM parts
"""

REDELIVERED_ARRIVALS_SQL = """
SELECT message_id, CAST(count(*) AS BIGINT) AS n_copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT coalesce(CAST(Records AS VARCHAR), '<null>')) = 1 AS same_records
FROM arrival_events GROUP BY message_id HAVING count(*) > 1
"""

WORKBOOK_DISCOVERY_SQL = """
SELECT path, regexp_extract(path, '^(.*/)', 1) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS name,
       suffix(regexp_extract(path, '([^/]*)$', 1), '.xlsx') AS accepted
FROM workbook_files
"""

LABEL_ID_NEAR_MISSES_SQL = f"""
WITH ids AS (SELECT DISTINCT AccountId FROM fleet_inventory WHERE AccountId IS NOT NULL),
labels AS (SELECT AccountId, CAST(count(*) AS BIGINT) AS n_label_rows FROM compliance_labels GROUP BY AccountId),
unmatched AS (SELECT * FROM labels WHERE AccountId NOT IN (SELECT AccountId FROM ids)),
cand AS (
  SELECT AccountId AS label_id, n_label_rows,
         CASE WHEN regexp_matches({_strip('AccountId')}, '^[0-9]+$') AND length({_strip('AccountId')}) < 12
              THEN lpad({_strip('AccountId')}, 12, '0') ELSE {_strip('AccountId')} END AS matched_id
  FROM unmatched
)
SELECT label_id, matched_id, n_label_rows FROM cand
WHERE matched_id <> label_id AND matched_id IN (SELECT AccountId FROM ids)
"""


def queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "patch_group_instances": PATCH_GROUP_INSTANCES_SQL,
        "stopped_instance_share": STOPPED_INSTANCE_SHARE_SQL,
        "ssm_offline_share": SSM_OFFLINE_SHARE_SQL,
        "noncompliance_log_score": NONCOMPLIANCE_LOG_SCORE_SQL,
        "pending_reboot_share": PENDING_REBOOT_SHARE_SQL,
        "os_family_share": OS_FAMILY_SHARE_SQL,
        "old_instance_share": OLD_INSTANCE_SHARE_SQL,
        "in_scope_snapshot": IN_SCOPE_SNAPSHOT_SQL,
        "patch_group_census": PATCH_GROUP_CENSUS_SQL,
        "uptime_parse": UPTIME_PARSE_SQL,
        "noncompliant_count_parse": NONCOMPLIANT_COUNT_PARSE_SQL,
        "instance_flags": INSTANCE_FLAGS_SQL,
        "resource_account_conflicts": RESOURCE_ACCOUNT_CONFLICTS_SQL,
        "duplicate_instances": DUPLICATE_INSTANCES_SQL,
        "old_instance_list": OLD_INSTANCE_LIST_SQL,
        "offline_instance_list": OFFLINE_INSTANCE_LIST_SQL,
        "late_inventory_files": LATE_INVENTORY_FILES_SQL,
        "workbook_discovery": WORKBOOK_DISCOVERY_SQL,
        "label_id_near_misses": LABEL_ID_NEAR_MISSES_SQL,
        **queries_without_patch_functions(),
    }


# Queries below also need two functions registered in DuckDB:
# patch_count(cell VARCHAR, state VARCHAR) -> BIGINT, the number of
# top-level dict entries whose stripped, lower-cased text State equals
# state, and patch_ok(cell VARCHAR) -> BOOLEAN, false when the stripped cell
# is non-empty and no printed list literal. They state the decoding rule
# independently of the Spark decoder.

_ROW_FEATURES = f"""
  {_norm('EC2State')} = 'stopped' AS stopped,
  {_norm('EC2State')} = 'running' AS running,
  {_OFFLINE} AS offline,
  {_norm('ssm_ping_status')} = 'online' AS online,
  CASE WHEN {_NUMBER} > -1 THEN ln(1 + {_NUMBER}) END AS log_term,
  {_PENDING} AS pending,
  patch_count(InstalledPendingReboot, 'installedpendingreboot') AS pp,
  patch_count(FailedPatch, 'failed') AS fp,
  patch_count(MissingPatch, 'missing') AS mp,
  {_WIN} AS win,
  {_LIN} AS lin,
  {_DAYS} AS days
"""

_FEATURE_AGGREGATES = """
  count(DISTINCT ResourceId) AS n,
  count(*) FILTER (WHERE stopped) AS stopped,
  count(*) FILTER (WHERE running) AS running,
  count(*) FILTER (WHERE offline) AS offline,
  count(*) FILTER (WHERE online) AS online,
  coalesce(sum(log_term), 0.0) AS score,
  count(*) FILTER (WHERE pending) AS pending,
  sum(pp) AS pp, sum(fp) AS fp, sum(mp) AS mp,
  count(*) FILTER (WHERE win) AS win,
  count(*) FILTER (WHERE lin) AS lin,
  CASE WHEN count(days) > 0 THEN count(*) FILTER (WHERE days > 365) END AS old
"""


def _feature_projection() -> str:
    return f"""
  CAST(n AS BIGINT) AS Patch_Group_Instances,
  CAST(stopped AS BIGINT) AS Stopped_Instances,
  CAST(running AS BIGINT) AS Running_Instances,
  {_pct('stopped', 'n')} AS Stopped_Instances_Percentage,
  CAST(offline AS BIGINT) AS Offline_Instances,
  CAST(online AS BIGINT) AS Online_Instances,
  {_pct('offline', 'n')} AS Offline_Instances_Percentage,
  score AS Total_NonCompliance_Log_Score,
  CAST(pending AS BIGINT) AS Pending_Reboot_Instances,
  {_pct('pending', 'n')} AS Pending_Reboot_Percentage,
  CAST(pp AS BIGINT) AS Total_Pending_Reboot_Patch_Count,
  CAST(fp AS BIGINT) AS Total_Failed_Patch_Patch_Count,
  CAST(mp AS BIGINT) AS Total_Missing_Patch_Count,
  CAST(win AS BIGINT) AS Windows_Count,
  CAST(lin AS BIGINT) AS Linux_Count,
  {_pct('win', 'n')} AS Windows_Percentage,
  {_pct('lin', 'n')} AS Linux_Percentage,
  CAST(old AS BIGINT) AS Old_Instance_Count,
  CASE WHEN old IS NULL THEN NULL ELSE {_pct('old', 'n')} END AS Old_Instance_Percentage
"""


def _features_sql(keys: list[str], rows: str) -> str:
    key_list = ", ".join(keys)
    return f"""
WITH r AS (SELECT {key_list}, ResourceId, {_ROW_FEATURES} FROM ({rows}) src),
a AS (SELECT {key_list}, {_FEATURE_AGGREGATES} FROM r GROUP BY {key_list})
SELECT {key_list}, {_feature_projection()} FROM a
"""


_IN_SCOPE_ROWS = f"SELECT * FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL"
_TEXT_COLUMNS = [
    "AccountId", "ResourceId", "PatchGroup", "EC2State", "ssm_ping_status", "TotalNonCompliantCount",
    "InstalledPendingReboot", "FailedPatch", "MissingPatch", "PlatformDetails", "Uptime",
]
_NAN_ROWS = (
    "SELECT "
    + ", ".join(f"coalesce({c}, 'nan') AS {c}" for c in _TEXT_COLUMNS)
    + f" FROM fleet_inventory WHERE {_IN_SCOPE}"
)

ACCOUNT_FEATURES_SQL = _features_sql(["AccountId"], _IN_SCOPE_ROWS)
ACCOUNT_FEATURES_SCRIPT_MODE_SQL = _features_sql(["AccountId"], _NAN_ROWS)
SNAPSHOT_ACCOUNT_FEATURES_SQL = _features_sql(
    ["folder", "AccountId"], f"SELECT *, {_FOLDER} AS folder FROM ({_IN_SCOPE_ROWS})"
)
ACCOUNT_LATEST_FEATURES_SQL = _features_sql(
    ["AccountId", "snapshot_date"],
    f"""SELECT * FROM (SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM ({_IN_SCOPE_ROWS})) d
        WHERE snapshot_date = (SELECT max(x.snapshot_date) FROM
          (SELECT AccountId, {_SNAPSHOT_DATE} AS snapshot_date FROM ({_IN_SCOPE_ROWS})) x
          WHERE x.AccountId = d.AccountId)""",
)

_DATED_FEATURES = _features_sql(
    ["AccountId", "snapshot_date"],
    f"SELECT * FROM (SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM ({_IN_SCOPE_ROWS})) d "
    "WHERE snapshot_date IS NOT NULL",
)


def _change(name: str) -> str:
    change = f"l.{name} - p.{name}"
    if name.endswith("_Percentage"):
        change = f"round({change}, 2)"
    elif name == "Total_NonCompliance_Log_Score":
        change = f"round({change}, 6)"
    return change


ACCOUNT_FEATURE_DRIFT_SQL = f"""
WITH f AS ({_DATED_FEATURES}),
r AS (SELECT *, row_number() OVER (PARTITION BY AccountId ORDER BY snapshot_date DESC) AS k FROM f)
SELECT l.AccountId, l.snapshot_date AS latest_date, p.snapshot_date AS previous_date,
  {", ".join(f"{_change(c)} AS change_{c}" for c in FEATURE_COLUMNS)},
  CASE WHEN p.AccountId IS NOT NULL THEN
    {" OR ".join(f"coalesce({_change(c)} > 0, false)" for c in WORSENING_FEATURES)}
  END AS worsening
FROM (SELECT * FROM r WHERE k = 1) l LEFT JOIN (SELECT * FROM r WHERE k = 2) p ON l.AccountId = p.AccountId
"""

FAILED_PATCH_TOTAL_SQL = f"""
SELECT AccountId, CAST(sum(patch_count(FailedPatch, 'failed')) AS BIGINT) AS Total_Failed_Patch_Patch_Count
FROM ({_IN_SCOPE_ROWS}) GROUP BY AccountId
"""
MISSING_PATCH_TOTAL_SQL = f"""
SELECT AccountId, CAST(sum(patch_count(MissingPatch, 'missing')) AS BIGINT) AS Total_Missing_Patch_Count
FROM ({_IN_SCOPE_ROWS}) GROUP BY AccountId
"""
PENDING_REBOOT_PATCH_TOTAL_SQL = f"""
SELECT AccountId,
       CAST(sum(patch_count(InstalledPendingReboot, 'installedpendingreboot')) AS BIGINT)
         AS Total_Pending_Reboot_Patch_Count
FROM ({_IN_SCOPE_ROWS}) GROUP BY AccountId
"""

PATCH_LIST_DECODE_SQL = """
SELECT source_file, ResourceId,
       patch_count(InstalledPendingReboot, 'installedpendingreboot') AS pending_patches,
       patch_ok(InstalledPendingReboot) AS pending_ok,
       patch_count(FailedPatch, 'failed') AS failed_patches, patch_ok(FailedPatch) AS failed_ok,
       patch_count(MissingPatch, 'missing') AS missing_patches, patch_ok(MissingPatch) AS missing_ok
FROM fleet_inventory
"""

INVENTORY_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE AccountId IS NULL) AS BIGINT) AS null_account,
       CAST(count(*) FILTER (WHERE ResourceId IS NULL) AS BIGINT) AS null_resource,
       CAST(count(*) FILTER (WHERE NOT coalesce({_IN_SCOPE}, false)) AS BIGINT) AS out_of_scope,
       CAST(count(*) FILTER (WHERE TotalNonCompliantCount IS NOT NULL AND ({_NUMBER}) IS NULL) AS BIGINT) AS bad_count,
       CAST(sum(CAST(NOT patch_ok(InstalledPendingReboot) AS INTEGER) + CAST(NOT patch_ok(FailedPatch) AS INTEGER)
                + CAST(NOT patch_ok(MissingPatch) AS INTEGER)) AS BIGINT) AS bad_patch_cells,
       CAST(count(*) FILTER (WHERE Uptime IS NOT NULL AND ({_DAYS}) IS NULL) AS BIGINT) AS bad_uptime
FROM fleet_inventory GROUP BY source_file
"""

REBOOT_NEEDED_INSTANCES_SQL = f"""
SELECT folder, AccountId, ResourceId, max(p) AS pending_patches FROM (
  SELECT {_FOLDER} AS folder, AccountId, ResourceId,
         patch_count(InstalledPendingReboot, 'installedpendingreboot') AS p
  FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL AND ResourceId IS NOT NULL)
WHERE p > 0 GROUP BY 1, 2, 3
"""

_DATED_IN_SCOPE = f"SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM fleet_inventory WHERE {_IN_SCOPE}"

FLEET_WEEKLY_TREND_SQL = f"""
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT AccountId) AS BIGINT) AS n_accounts,
       CAST(count(DISTINCT ResourceId) AS BIGINT) AS n_instances,
       CAST(count(*) FILTER (WHERE {_norm('EC2State')} = 'stopped') AS BIGINT) AS stopped_rows,
       CAST(count(*) FILTER (WHERE {_OFFLINE}) AS BIGINT) AS offline_rows,
       CAST(count(*) FILTER (WHERE {_PENDING}) AS BIGINT) AS pending_reboot_rows,
       CAST(count(*) FILTER (WHERE ({_DAYS}) > 365) AS BIGINT) AS old_rows,
       CAST(sum(patch_count(FailedPatch, 'failed')) AS BIGINT) AS failed_patches,
       CAST(sum(patch_count(MissingPatch, 'missing')) AS BIGINT) AS missing_patches
FROM ({_DATED_IN_SCOPE}) GROUP BY snapshot_date
"""

_ACCOUNT_WEEKS = f"""
SELECT AccountId, snapshot_date, CAST(count(DISTINCT ResourceId) AS BIGINT) AS instances,
       CAST(sum(patch_count(FailedPatch, 'failed')) AS BIGINT) AS failed_patches,
       CAST(sum(patch_count(MissingPatch, 'missing')) AS BIGINT) AS missing_patches
FROM ({_DATED_IN_SCOPE}) WHERE AccountId IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY AccountId, snapshot_date
"""

ACCOUNT_WEEK_OVER_WEEK_SQL = f"""
SELECT AccountId, snapshot_date, instances, failed_patches, missing_patches,
       lag(snapshot_date) OVER w AS prev_date,
       instances - lag(instances) OVER w AS delta_instances,
       failed_patches - lag(failed_patches) OVER w AS delta_failed,
       missing_patches - lag(missing_patches) OVER w AS delta_missing
FROM ({_ACCOUNT_WEEKS}) WINDOW w AS (PARTITION BY AccountId ORDER BY snapshot_date)
"""

TOP_FAILED_ACCOUNTS_SQL = f"""
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, AccountId, failed_patches FROM (
  SELECT snapshot_date, AccountId, failed_patches,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY failed_patches DESC, AccountId) AS rank
  FROM ({_ACCOUNT_WEEKS}))
WHERE rank <= 10
"""

TOP_NONCOMPLIANT_ACCOUNTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, AccountId, score FROM (
  SELECT AccountId, Total_NonCompliance_Log_Score AS score,
         row_number() OVER (ORDER BY round_even(Total_NonCompliance_Log_Score, 6) DESC, AccountId) AS rank
  FROM ({NONCOMPLIANCE_LOG_SCORE_SQL}))
WHERE rank <= 20
"""

_PCTS = [
    "Stopped_Instances_Percentage", "Offline_Instances_Percentage", "Pending_Reboot_Percentage",
    "Windows_Percentage", "Linux_Percentage", "Old_Instance_Percentage",
]

OVER_100_PERCENT_ACCOUNTS_SQL = f"""
SELECT AccountId, CAST({' + '.join(f'coalesce(CAST({c} > 100 AS INTEGER), 0)' for c in _PCTS)} AS INTEGER) AS n_over,
       greatest({', '.join(_PCTS)}) AS max_percentage,
       Patch_Group_Instances AS instances
FROM ({ACCOUNT_FEATURES_SQL})
WHERE {' OR '.join(f'{c} > 100' for c in _PCTS)}
"""

_FEATURE_NAMES = [
    "Patch_Group_Instances", "Stopped_Instances", "Running_Instances", "Stopped_Instances_Percentage",
    "Offline_Instances", "Online_Instances", "Offline_Instances_Percentage",
    "Total_NonCompliance_Log_Score", "Pending_Reboot_Instances", "Pending_Reboot_Percentage",
    "Total_Pending_Reboot_Patch_Count", "Total_Failed_Patch_Patch_Count", "Total_Missing_Patch_Count",
    "Windows_Count", "Linux_Count", "Windows_Percentage", "Linux_Percentage",
    "Old_Instance_Count", "Old_Instance_Percentage",
]

TRAINING_SET_ASSEMBLY_SQL = f"""
WITH f AS ({ACCOUNT_FEATURES_SQL}),
l AS (SELECT AccountId, any_value(AccountName) AS AccountName,
             any_value(CompliancePercentage) AS CompliancePercentage
      FROM compliance_labels WHERE CompliancePercentage IS NOT NULL
      GROUP BY AccountId HAVING count(*) = 1)
SELECT f.AccountId, l.AccountName,
       {', '.join(f'coalesce(f.{c}, 0) AS {c}' for c in _FEATURE_NAMES)},
       l.CompliancePercentage
FROM f JOIN l ON f.AccountId = l.AccountId
"""

UNLABELED_ACCOUNTS_SQL = f"""
SELECT AccountId, CAST(Patch_Group_Instances AS BIGINT) AS instances FROM ({PATCH_GROUP_INSTANCES_SQL}) f
WHERE AccountId NOT IN (SELECT AccountId FROM compliance_labels WHERE CompliancePercentage IS NOT NULL)
"""

LABEL_QUALITY_CHECK_SQL = f"""
WITH f AS (SELECT DISTINCT AccountId FROM fleet_inventory WHERE {_IN_SCOPE} AND AccountId IS NOT NULL)
SELECT l.AccountId, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE CompliancePercentage IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT CompliancePercentage) AS BIGINT) AS n_values,
       coalesce(bool_and(CompliancePercentage BETWEEN 0 AND 100) FILTER (WHERE CompliancePercentage IS NOT NULL), true) AS in_range,
       l.AccountId IN (SELECT AccountId FROM f) AS has_features,
       (l.AccountId IN (SELECT AccountId FROM f)) AND count(CompliancePercentage) = 1 AS usable
FROM compliance_labels l GROUP BY l.AccountId
"""

HOLDOUT_METRICS_SQL = f"""
WITH f AS ({SSM_OFFLINE_SHARE_SQL}),
l AS (SELECT AccountId, any_value(CompliancePercentage) AS y FROM compliance_labels
      WHERE CompliancePercentage IS NOT NULL GROUP BY AccountId HAVING count(*) = 1),
t AS (SELECT l.y, greatest(0.0, 100 - coalesce(f.Offline_Instances_Percentage, 0.0)) AS p
      FROM f JOIN l ON f.AccountId = l.AccountId)
SELECT CAST(count(*) AS BIGINT) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) = 0
              THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) END AS r2
FROM t
"""


INSTANCE_CURRENT_STATE_SQL = f"""
SELECT ResourceId, AccountId, snapshot_date, source_file, loaded_at, EC2State, ssm_ping_status,
       PlatformDetails, Uptime, PatchGroup
FROM (
  SELECT *, row_number() OVER (PARTITION BY ResourceId
           ORDER BY snapshot_date DESC NULLS LAST, loaded_at DESC, source_file DESC,
                    AccountId DESC NULLS LAST, EC2State DESC NULLS LAST, ssm_ping_status DESC NULLS LAST,
                    PlatformDetails DESC NULLS LAST, Uptime DESC NULLS LAST, PatchGroup DESC NULLS LAST) AS pick
  FROM (SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM fleet_inventory WHERE ResourceId IS NOT NULL))
WHERE pick = 1
"""

FOLDER_FILE_MANIFEST_SQL = f"""
WITH r AS (
  SELECT source_file, ResourceId, loaded_at,
         md5(CAST(row(AccountId, ResourceId, PatchGroup, EC2State, ssm_ping_status,
             TotalNonCompliantCount, InstalledPendingReboot, FailedPatch, MissingPatch,
             PlatformDetails, Uptime, InstanceType, Region, InstanceName, ImageId,
             PrivateIpAddress, LaunchTime, LastPingDateTime, Tags) AS VARCHAR)) AS fp
  FROM fleet_inventory
), files AS (
  SELECT source_file, {_FOLDER} AS folder, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(DISTINCT ResourceId) AS BIGINT) AS n_instances, min(loaded_at) AS loaded_at,
         md5(string_agg(fp, ',' ORDER BY fp)) AS content
  FROM r GROUP BY source_file
)
SELECT f.source_file, f.folder, f.n_rows, f.n_instances, f.loaded_at,
       (SELECT min(o.source_file) FROM files o
        WHERE o.folder = f.folder AND o.content = f.content AND o.source_file <> f.source_file) AS same_as
FROM files f
"""

# Needs patch_states(cell VARCHAR) -> VARCHAR[]: the stripped, lower-cased
# text State of each top-level dict entry that has one.
PATCH_STATE_CENSUS_SQL = """
WITH e AS (
  SELECT 'InstalledPendingReboot' AS list_column, AccountId, unnest(patch_states(InstalledPendingReboot)) AS state
  FROM fleet_inventory
  UNION ALL
  SELECT 'FailedPatch', AccountId, unnest(patch_states(FailedPatch)) FROM fleet_inventory
  UNION ALL
  SELECT 'MissingPatch', AccountId, unnest(patch_states(MissingPatch)) FROM fleet_inventory
)
SELECT list_column, state, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT AccountId) AS BIGINT) AS n_accounts
FROM e GROUP BY list_column, state
"""


def queries_with_patch_functions() -> dict[str, str]:
    """Reference SQL that needs ``patch_count`` and ``patch_ok`` registered."""
    return {
        "account_features": ACCOUNT_FEATURES_SQL,
        "account_features_script_mode": ACCOUNT_FEATURES_SCRIPT_MODE_SQL,
        "snapshot_account_features": SNAPSHOT_ACCOUNT_FEATURES_SQL,
        "account_latest_features": ACCOUNT_LATEST_FEATURES_SQL,
        "account_feature_drift": ACCOUNT_FEATURE_DRIFT_SQL,
        "failed_patch_total": FAILED_PATCH_TOTAL_SQL,
        "missing_patch_total": MISSING_PATCH_TOTAL_SQL,
        "pending_reboot_patch_total": PENDING_REBOOT_PATCH_TOTAL_SQL,
        "patch_list_decode": PATCH_LIST_DECODE_SQL,
        "inventory_quality_by_file": INVENTORY_QUALITY_BY_FILE_SQL,
        "reboot_needed_instances": REBOOT_NEEDED_INSTANCES_SQL,
        "fleet_weekly_trend": FLEET_WEEKLY_TREND_SQL,
        "account_week_over_week": ACCOUNT_WEEK_OVER_WEEK_SQL,
        "top_failed_accounts": TOP_FAILED_ACCOUNTS_SQL,
        "over_100_percent_accounts": OVER_100_PERCENT_ACCOUNTS_SQL,
        "training_set_assembly": TRAINING_SET_ASSEMBLY_SQL,
        "feature_table_export": ACCOUNT_FEATURES_SQL,
        "patch_state_census": PATCH_STATE_CENSUS_SQL,
    }


def queries_without_patch_functions() -> dict[str, str]:
    """Additional reference SQL that runs on plain DuckDB."""
    return {
        "top_noncompliant_accounts": TOP_NONCOMPLIANT_ACCOUNTS_SQL,
        "unlabeled_accounts": UNLABELED_ACCOUNTS_SQL,
        "label_quality_check": LABEL_QUALITY_CHECK_SQL,
        "holdout_metrics": HOLDOUT_METRICS_SQL,
        "instance_current_state": INSTANCE_CURRENT_STATE_SQL,
        "folder_file_manifest": FOLDER_FILE_MANIFEST_SQL,
    }
