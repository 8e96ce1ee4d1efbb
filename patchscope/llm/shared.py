"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from patchscope.session import new_run_dir

#: Rows per Arrow batch. Texts can be very long, so batches are kept short.
BATCH_ROWS = 500

#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana, Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor,
    start from the written table.
    """
    path = new_run_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole texts within a worker's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class RecentCache(dict):
    """A dict of bounded size that forgets what was not used lately.

    Entries live in two generations. When the young one is full it becomes
    the old one, and an old entry that is read again moves back. Forgotten
    entries are computed again, so the bound never changes a result.
    """

    def __init__(self, entries: int = 600_000):
        super().__init__()
        self.entries = entries
        self.old: dict = {}

    def missing(self, keys) -> set:
        """The distinct ``keys`` to compute; what is old becomes young."""
        if len(self) > self.entries:
            self.old = dict(self)
            self.clear()
        absent = set()
        for key in set(keys):
            if key not in self:
                if key in self.old:
                    self[key] = self.old[key]
                else:
                    absent.add(key)
        return absent

    def forget_long(self, keys, length: int = 64) -> None:
        """Drop the ``keys`` over ``length`` characters, which rarely recur."""
        for key in keys:
            if len(key) > length:
                del self[key]
