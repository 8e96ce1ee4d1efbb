"""Patches over the weekly snapshots against plain Python on the same tables."""

import ast
import datetime as dt
import os
from collections import defaultdict

import pytest

import literal_reference as ref
from patchscope.functions.patches import patch_entries

GROUPS = ("sat_22:00", "sat_22:00_rollingreboot")


def snapshot_date(path):
    for part in path.split("/"):
        try:
            if len(part) == 10:
                return dt.datetime.strptime(part, "%Y-%m-%d").date()
        except ValueError:
            continue
    return None


def entries(cell, state):
    """``(title, installed)`` of the counted entries; None if the cell does not decode."""
    found = ref.decode(cell)
    if found is None:
        return None
    out = []
    for entry in found:
        if (ref.state_of(entry) or "").strip().lower() != state:
            continue
        title = installed = None
        for key, value in zip(entry.keys, entry.values):
            if isinstance(key, ast.Constant) and key.value == "Title":
                title = value.value if isinstance(value, ast.Constant) and isinstance(value.value, str) else None
            if isinstance(key, ast.Constant) and key.value == "InstalledTime":
                installed = None
                if isinstance(value, ast.Call) and value.func.attr == "datetime":
                    try:
                        installed = dt.datetime(*[part.value for part in value.args], tzinfo=dt.timezone.utc)
                    except (TypeError, ValueError):
                        pass
        out.append((title, installed))
    return out


def rows_of(df):
    rows = [row.asDict() | {"date": snapshot_date(row.source_file)} for row in df.collect()]
    return [row for row in rows if row["PatchGroup"] in GROUPS and row["date"]]


def plain_resolution(rows):
    dates, open_on = defaultdict(set), defaultdict(dict)
    for row in rows:
        missing, failed = entries(row["MissingPatch"], "missing"), entries(row["FailedPatch"], "failed")
        if row["ResourceId"] is None or missing is None or failed is None:
            continue
        dates[row["ResourceId"]].add(row["date"])
        for title, is_failed in [(t, False) for t, _ in missing] + [(t, True) for t, _ in failed]:
            if title is not None:
                held = open_on[row["ResourceId"], title]
                held[row["date"]] = held.get(row["date"], False) or is_failed
    for (resource, title), held in open_on.items():
        spell = []
        for date in [*sorted(dates[resource]), None]:
            if date in held:
                spell.append(date)
            elif spell:
                days = (date - spell[0]).days if date else None
                yield resource, title, spell[0], spell[-1], len(spell), sum(held[d] for d in spell), date, days
                spell = []


def plain_latency(rows):
    found = defaultdict(list)
    for row in rows:
        for _, installed in entries(row["InstalledPendingReboot"], "installedpendingreboot") or []:
            if row["AccountId"] is not None:
                found[row["AccountId"], row["date"]].append(installed)
    for (account, date), times in found.items():
        midnight = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        timed = [time for time in times if time]
        waits = [(midnight - time) // dt.timedelta(microseconds=1) for time in timed]
        hour = 3_600_000_000
        stats = (sum(waits) / len(waits) / hour, max(waits) / hour, min(timed)) if waits else (None,) * 3
        yield account, date, len(times), len(timed), *stats


def plain_rollout(rows):
    found = defaultdict(lambda: [set(), set(), set(), set(), set()])
    for row in rows:
        for at, (column, state) in enumerate(
            [("MissingPatch", "missing"), ("FailedPatch", "failed"), ("InstalledPendingReboot", "installedpendingreboot")]
        ):
            for title, _ in entries(row[column], state) or []:
                if title is not None:
                    held = found[row["date"], title]
                    for place, value in ((at, row["ResourceId"]), (3, row["ResourceId"]), (4, row["AccountId"])):
                        held[place] |= {value} - {None}
    for key, held in found.items():
        yield *key, *map(len, held)


# Printed lists with all that a Python literal may hold.
LITERALS = [
    "[{'Title': 'x', 'State': 'failed',},]", "[{1: 2, None: 3, 'State': 'Failed'}]", "[{'State': 'fai' 'led', 'Title': \"it\" 's'}]",
    "[.5, +1, 1., 1_000, -2e3, {'State': 'failed', 'n': 7,}]", "[,]", "[1,,]", "[1 + 2, {'State': 'failed'}]", "[1x]", "[{'State': 'failed'}",
    "[{'Title': 'a, ]', 'State': 'failed',}]", "[{'Title': 5, 'State': 'failed'}]", "[{'Title': 'a', 'Title': 'b', 'State': 'failed'}]",
    *(f"[{{'Title': {title!r}, 'State': 'Failed'}}]" for title in ["It's", "a\\b", "tab\t", "\x85\x00\x01", "\U000e0001q", "a'b\"c\n", " \\x41\\d ", "😀"]),
    "[{'Title': '\\101\\a\\v\\U0001f600', 'State': 'failed'}]",
    *(f"[{{'State': 'failed', 'InstalledTime': datetime.datetime({args})}}]" for args in [
        "2026, 8, 29, 23, 27, 5, 123456, tzinfo=tzlocal()", "2026, 8, 29", "2026, 13, 1", "2026, 2, 30", "2026, 8, 29, 1, 2, 60", "2026, 8, 29, 24",
        "2026, 8, 29, tzinfo=datetime.timezone(datetime.timedelta(seconds=7200))", "2026, 8",
    ]),
]


def test_entries_match_the_literal(spark):
    df = spark.createDataFrame(list(enumerate(LITERALS)), "i int, cell string")
    for row in df.select("i", patch_entries("cell", "failed").alias("found"), "cell").collect():
        found = None if row.found is None else [(e.title, e.installed) for e in row.found]
        expected = entries(row.cell, "failed")
        assert found == (expected and [(title, time and time.replace(tzinfo=None)) for title, time in expected]), row.cell
