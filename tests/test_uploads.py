"""The feature stage on folders of CSV inventories and of uploaded workbooks."""

import csv
import os

import pytest

from compare import canonical
from inventory_rows import INVENTORY_COLUMNS
from patchscope.operators.snapshots import snapshot_account_features
from patchscope.sources.csv_inventory import land_csv_inventory

HEADER = ["EC2-State" if c == "EC2State" else c for c in INVENTORY_COLUMNS]

# Made-up rows with all that a quoted cell can hold, and cells that mean nothing.
AWKWARD = [
    ["007 ", 'i-"1"', "sat_22:00", "a,b", "C:\\dir\\", "line\nbreak\r\nend", '""', "\\", "'x', \"y\"", " padded\t", "N/A"],
    ["nan", "", "sat_22:00", "NULL", "None", "#N/A", "n/a ", "NaN", " ", "é\u00a0😀", "-"],
]
EXPECTED = [
    AWKWARD[0][:10] + [None],
    [None, None, "sat_22:00", None, None, None, "n/a ", None, " ", "é\u00a0😀", "-"],
]


def write_csv_file(path, rows, header=HEADER, order=None, mark="", end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    order = order or range(len(header))
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(mark)
        out = csv.writer(file, lineterminator=end)
        out.writerows([row[at] for at in order] for row in [header, *rows])


def test_cells_come_back_unchanged(spark, scratch):
    root = f"{scratch}/files"
    write_csv_file(f"{root}/b/team a+b/raw/2026-01-04/x 1.csv", AWKWARD)
    write_csv_file(f"{root}/b/other%20/y.csv", AWKWARD, order=range(10, -1, -1), mark="\ufeff", end="\r\n")
    write_csv_file(f"{root}/b/other%20/only header.csv", [])
    write_csv_file(f"{root}/b/other%20/not.txt", AWKWARD)
    found = land_csv_inventory(spark, root, f"{scratch}/out")
    assert found.columns == [*INVENTORY_COLUMNS, "source_file"]
    files = ["s3://b/team a+b/raw/2026-01-04/x 1.csv", "s3://b/other%20/y.csv"]
    expected = [[*row, file] for file in files for row in EXPECTED]
    expected[2][5] = "line\nbreak\nend"  # the second file's lines end in \r\n
    assert canonical(map(tuple, found.collect())) == canonical(map(tuple, expected))
