"""Object paths: folders, snapshot dates and run-path routing.

A snapshot is one folder of uploaded workbooks. Layouts vary
(``<team>/raw/<date>/``, ``raw/<date>/<team>/``, ``sandbox/uploads/<date>/``),
so the snapshot date is the first path segment written ``YYYY-MM-DD``
wherever it sits, and a folder is everything up to the last ``/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchscope.functions.text import col_of

DATE_SEGMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def folder_of(path: Column | str) -> Column:
    """The path up to and including its last ``/``; ``''`` when none."""
    return F.regexp_extract(col_of(path), r"(?s)^(.*/)", 1)


def name_of(path: Column | str) -> Column:
    """The part of the path after its last ``/``."""
    return F.regexp_extract(col_of(path), r"(?s)([^/]*)$", 1)


def snapshot_date(path: Column | str) -> Column:
    """First ``/``-separated segment that is a valid ``YYYY-MM-DD`` date."""
    segments = F.split(col_of(path), "/")
    dates = F.filter(
        segments,
        lambda s: s.rlike(DATE_SEGMENT) & F.try_to_date(s, "yyyy-MM-dd").isNotNull(),
    )
    return F.try_to_date(F.get(dates, 0), "yyyy-MM-dd")


def url_decode_key(key: Column | str) -> Column:
    """Decode a notification object key (``+`` is a space, ``%XX`` UTF-8)."""
    return F.try_url_decode(col_of(key))


def has_raw_segment(folder: Column | str) -> Column:
    """True when some ``/``-separated segment of ``folder`` is exactly ``raw``."""
    return F.exists(F.split(col_of(folder), "/"), lambda s: s == F.lit("raw"))


def replace_raw_segments(path: Column | str) -> Column:
    """Replace every whole ``raw`` segment by ``processed``."""
    segments = F.split(col_of(path), "/")
    renamed = F.transform(segments, lambda s: F.when(s == "raw", F.lit("processed")).otherwise(s))
    return F.array_join(renamed, "/")


def run_paths(bucket: Column, key: Column) -> dict[str, Column]:
    """Input, processed-output and model-output folders for one object.

    ``InputData`` is ``s3://<bucket>/<folder of key>``; the outputs replace
    whole ``raw`` segments by ``processed`` and are null when the folder has
    no ``raw`` segment, so that outputs never land inside the watched input.
    """
    folder = folder_of(key)
    input_data = F.concat(F.lit("s3://"), bucket, F.lit("/"), folder)
    raw_ok = has_raw_segment(folder)
    processed = F.when(
        raw_ok, F.concat(F.lit("s3://"), bucket, F.lit("/"), replace_raw_segments(folder))
    )
    return {
        "InputData": input_data,
        "raw_ok": raw_ok,
        "ProcessedOutput": processed,
        "ModelOutput": F.concat(processed, F.lit("model/")),
    }


def folder_run_paths(folder: Column) -> dict[str, Column]:
    """The same routing for a folder that is already a full path."""
    raw_ok = has_raw_segment(folder)
    processed = F.when(raw_ok, replace_raw_segments(folder))
    return {
        "InputData": folder,
        "raw_ok": raw_ok,
        "ProcessedOutput": processed,
        "ModelOutput": F.concat(processed, F.lit("model/")),
    }


def legacy_run_paths(bucket: Column, key: Column) -> dict[str, Column]:
    """The original upload handler's three paths, quirks included.

    The processed folder replaces ``/raw/`` only where it is surrounded by
    slashes inside the key's directory, so a leading or final ``raw`` is
    kept; the model folder sits under the input folder after a double slash;
    a key without ``/`` is used whole as its own folder.
    """
    has_slash = F.instr(key, "/") > 0
    directory = F.when(has_slash, F.regexp_extract(key, r"(?s)^(.*)/", 1)).otherwise(F.lit(""))
    processed_dir = F.replace(directory, F.lit("/raw/"), F.lit("/processed/"))
    prefix = F.concat(F.lit("s3://"), bucket, F.lit("/"))
    input_dir = F.when(has_slash, directory).otherwise(key)
    input_data = F.concat(prefix, input_dir, F.lit("/"))
    return {
        "InputData": input_data,
        "ProcessedOutput": F.concat(prefix, processed_dir, F.lit("/")),
        "ModelOutput": F.concat(input_data, F.lit("/model/")),
    }
