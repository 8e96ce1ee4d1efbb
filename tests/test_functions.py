import json

import pytest
from pyspark.sql import functions as F

from patchscope.functions import (
    WHITESPACE,
    folder_of,
    legacy_run_paths,
    lenient_number,
    log_term,
    name_of,
    norm,
    patch_count,
    patch_ok,
    pct,
    run_paths,
    snapshot_date,
    strip,
    uptime_days,
    url_decode_key,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_whitespace_covers_python_strip():
    assert " " in WHITESPACE and "\t" in WHITESPACE and "　" in WHITESPACE
    assert all(ch.isspace() for ch in WHITESPACE)


def test_norm_strips_unicode_whitespace(spark):
    cells = [" Running ", " STOPPED\t", " online　", None, "x y"]
    got = [r[0] for r in one_column(spark, cells).select(norm("c")).collect()]
    assert got == ["running", "stopped", "online", None, "x y"]
    got = [r[0] for r in one_column(spark, [" a b\n"]).select(strip("c")).collect()]
    assert got == ["a b"]


@pytest.mark.parametrize(
    "cell,number",
    [
        ("7", 7.0), ("7.0", 7.0), (" 7 ", 7.0), ("-1", -1.0), ("1e3", 1000.0), (" 3 ", 3.0),
        ("unknown", None), ("nan", None), ("inf", None), ("3d", None), ("1f", None), ("", None), (None, None),
    ],
)
def test_lenient_number(spark, cell, number):
    got = one_column(spark, [cell]).select(lenient_number("c")).first()[0]
    assert got == number


def test_log_term_skips_minus_one_and_below(spark):
    df = spark.createDataFrame([(v,) for v in [-2.0, -1.0, 0.0, 3.0]], "x double")
    got = [r[0] for r in df.select(log_term(F.col("x"))).collect()]
    assert got[:2] == [None, None]
    assert got[2] == 0.0 and abs(got[3] - 1.3862943611198906) < 1e-12


@pytest.mark.parametrize(
    "cell,days",
    [
        ("365 days", 365), ("366 days", 366), ("400 Days", 400), ("400days", 400), (" 12 days ", 12),
        ("1 day", None), ("5 hours", None), ("400", None), ("1.5 days", None),
        ("3 days, 4:05:00", None), ("", None), (None, None),
    ],
)
def test_uptime_days(spark, cell, days):
    assert one_column(spark, [cell]).select(uptime_days("c")).first()[0] == days


def test_percentage_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (5, 32), (1, 3), (2, 3), (2, 1), (1, 0), (None, 3)], "c long, n long")
    got = [r[0] for r in df.select(pct(F.col("c"), F.col("n"))).collect()]
    assert got == [3.12, 15.62, 33.33, 66.67, 200.0, None, None]


def fixture_cases():
    # Patch-list cells with the count of 'failed' entries each must give.
    return [
        [None, 0], ["nan", 0], ["", 0], [" [] ", 0],
        ["[{'State': 'Failed'}, {'State': ' failed '}, {'State': 'Missing'}]", 2],
        ["[{'state': 'Failed'}, {'State': None}, {}]", 0],
        ["[{'State': 'Failed', 'T': datetime.datetime(2024, 1, 2, tzinfo=tzlocal()), 'Ok': False}]", 1],
        ["[{'Title': \"it's None (x86)\", 'State': 'Failed'}]", 1],
        ["[{'Title': \"{'State': 'Failed'}\", 'State': 'Installed'}]", 0],
        ["[{'Title': 'a\\xa0b \\'q\\'', 'State': 'Failed'}]", 1],
        ["[{'Inner': {'State': 'Failed'}}]", 0],
        ["[{'State': 'Failed'}, 3, 'x', None]", 1],
        ["[{'State': 'Missing', 'State': 'Failed'}]", 1],
        ["{'State': 'Failed'}", 0],
        ["[{'State': 'Failed'}", 0],
        ["[{'State': 'Failed', 'T': datetime.datetime(2024, 1, 2, tzinfo=tzutc())}]", 1],
        ["[{'State': 'Failed'}] * 2", 0],
        ["[{'State': '\\xa0Failed\\t'}]", 1],
        ["[{'State': 'Failed', 'T': datetime.datetime(2024, 1, 2, tzinfo=tzoffset(None, 3600))}]", 1],
        ["['{\"State\": \"failed\"}']", 0],
        ["[{'State': 'Failed'}]} x [2]", 0],
        ["[{'State': 'Failed'}], 'x': []", 0],
        ["[{'State': 'Failed'}], []", 0],
        ["[{'State': 'Failed'}, null]", 0],
        ["[{'State': 'Failed', 'Ok': true}]", 0],
        ["[{'State': 'Failed', 'Title': 'null, true', 'Ok': True}]", 1],
    ]


def test_patch_list_cases(spark):
    cases = fixture_cases()
    df = spark.createDataFrame([(c, n) for c, n in cases], "c string, want long")
    rows = df.select("c", "want", patch_count("c", "failed").alias("got")).collect()
    bad = [(r.c, r.want, r.got) for r in rows if r.want != r.got]
    assert not bad


def test_patch_ok_flags_undecodable_cells(spark):
    cells = [None, "", "  ", "[]", "nan", "[{'State': 'Failed'}", "[1] * 2", "[{'State': 'x'}]"]
    got = [r[0] for r in one_column(spark, cells).select(patch_ok("c")).collect()]
    assert got == [True, True, True, True, False, False, False, True]


def test_patch_list_matches_python_reference_on_generated_lists(spark):
    import random

    import literal_reference as ref

    rng = random.Random(7)
    states = ["Failed", " failed ", "FAILED", "Missing", "Installed", None, 3]
    cells = []
    for _ in range(200):
        entries = []
        for _ in range(rng.randint(0, 30)):
            choice = rng.random()
            if choice < 0.7:
                entry = {"Title": rng.choice(["a'b", 'q"x', "{'State': 'Failed'}", "é ß", "x,y"]),
                         "State": rng.choice(states)}
                if rng.random() < 0.3:
                    entry["When"] = "DT"
                entries.append(entry)
            elif choice < 0.8:
                entries.append(rng.choice(["x", 4, None, True, [1, {"State": "Failed"}]]))
            else:
                entries.append({"Inner": {"State": "Failed"}})
        text = repr(entries).replace(
            "'DT'", "datetime.datetime(2026, 10, 3, 22, 5, 1, tzinfo=tzlocal())"
        )
        cells.append(text)
    df = one_column(spark, cells).select("c", patch_count("c", "failed").alias("n"))
    for row in df.collect():
        assert row.n == ref.count_state(row.c, "failed"), row.c


def test_folder_name_and_snapshot_date(spark):
    paths = [
        "s3://b/team/raw/2026-09-06/f.xlsx",
        "s3://b/raw/2026-09-13/team a/f (1).xlsx",
        "s3://b/sandbox/uploads/2026-02-30/2026-03-01/f.xlsx",
        "f.xlsx",
        None,
    ]
    df = one_column(spark, paths).select(folder_of("c"), name_of("c"), snapshot_date("c").cast("string"))
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == ("s3://b/team/raw/2026-09-06/", "f.xlsx", "2026-09-06")
    assert rows[1] == ("s3://b/raw/2026-09-13/team a/", "f (1).xlsx", "2026-09-13")
    assert rows[2][2] == "2026-03-01"
    assert rows[3] == ("", "f.xlsx", None)


ROUTES = [
    ("p/raw/d1/f.xlsx", "s3://b/p/raw/d1/", True, "s3://b/p/processed/d1/"),
    ("p/raw/f.xlsx", "s3://b/p/raw/", True, "s3://b/p/processed/"),
    ("raw/d1/f.xlsx", "s3://b/raw/d1/", True, "s3://b/processed/d1/"),
    ("f.xlsx", "s3://b/", False, None),
    ("p/rawdata/f.xlsx", "s3://b/p/rawdata/", False, None),
]


def test_run_paths(spark):
    df = spark.createDataFrame([("b", k) for k, *_ in ROUTES], "bucket string, key string")
    paths = run_paths(F.col("bucket"), F.col("key"))
    got = df.select(*[v.alias(k) for k, v in paths.items()]).collect()
    for row, (_, inp, ok, processed) in zip(got, ROUTES):
        assert (row.InputData, row.raw_ok, row.ProcessedOutput) == (inp, ok, processed)
        assert row.ModelOutput == (None if processed is None else processed + "model/")


def test_legacy_run_paths_keep_the_quirks(spark):
    cases = [
        ("p/raw/d1/f.xlsx", "s3://b/p/raw/d1/", "s3://b/p/processed/d1/", "s3://b/p/raw/d1//model/"),
        ("p/raw/f.xlsx", "s3://b/p/raw/", "s3://b/p/raw/", "s3://b/p/raw//model/"),
        ("raw/d1/f.xlsx", "s3://b/raw/d1/", "s3://b/raw/d1/", "s3://b/raw/d1//model/"),
        ("f.xlsx", "s3://b/f.xlsx/", "s3://b//", "s3://b/f.xlsx//model/"),
    ]
    df = spark.createDataFrame([("b", c[0]) for c in cases], "bucket string, key string")
    paths = legacy_run_paths(F.col("bucket"), F.col("key"))
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in paths.items()]).collect()]
    assert got == [c[1:] for c in cases]


def test_url_decoding_of_keys(spark):
    keys = ["team+a/raw/x.xlsx", "caf%C3%A9/raw/f.xlsx", "a%2Bb/raw/f.xlsx", "bad%zz"]
    got = [r[0] for r in one_column(spark, keys).select(url_decode_key("c")).collect()]
    assert got == ["team a/raw/x.xlsx", "café/raw/f.xlsx", "a+b/raw/f.xlsx", None]


def test_cases_are_json_serialisable():
    json.dumps(fixture_cases())
