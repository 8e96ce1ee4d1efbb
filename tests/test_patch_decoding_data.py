"""The patch-list decoder agrees with a Python grammar on every real cell."""

import os

import pytest
from pyspark.sql import functions as F

import literal_reference as ref
from patchscope.functions.patches import PATCH_LIST_STATES, patch_count, patch_ok


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_distinct_cell_matches_the_reference(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "fleet_inventory.parquet")
    inventory = spark.read.parquet(path)
    for column, state in PATCH_LIST_STATES.items():
        cells = inventory.select(F.col(column).alias("c")).distinct()
        rows = cells.select("c", patch_count("c", state).alias("n"), patch_ok("c").alias("ok")).collect()
        for r in rows:
            assert r.n == ref.count_state(r.c, state), (column, r.c[:200])
            assert r.ok == ref.is_ok(r.c), (column, r.c[:200])
