"""Column expressions for inventory cells, patch lists, paths and metrics."""

from patchscope.functions.cells import (
    OLD_AFTER_DAYS,
    is_old,
    lenient_number,
    log_term,
    uptime_days,
)
from patchscope.functions.patches import (
    PATCH_LIST_STATES,
    count_state,
    decode_entries,
    entry_states,
    patch_count,
    patch_ok,
    text_states,
)
from patchscope.functions.paths import (
    folder_of,
    folder_run_paths,
    legacy_run_paths,
    name_of,
    run_paths,
    snapshot_date,
    url_decode_key,
)
from patchscope.functions.stats import pct, regression_metrics
from patchscope.functions.text import WHITESPACE, norm, strip

__all__ = [
    "OLD_AFTER_DAYS",
    "PATCH_LIST_STATES",
    "WHITESPACE",
    "count_state",
    "decode_entries",
    "entry_states",
    "folder_of",
    "folder_run_paths",
    "is_old",
    "legacy_run_paths",
    "lenient_number",
    "log_term",
    "name_of",
    "norm",
    "patch_count",
    "patch_ok",
    "pct",
    "regression_metrics",
    "run_paths",
    "snapshot_date",
    "strip",
    "text_states",
    "uptime_days",
    "url_decode_key",
]
