"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the
measurements and one integer whose bits name the failed rules; a policy is a
mask over those bits. A new policy, or the effect of leaving a rule out, is
then worked out from the ledger alone, without reading texts again.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.llm.shared import UNSPACED, short_batches

MEASUREMENTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_unspaced long"

#: Rule name and the condition under which a document fails it, in the order
#: of their bits. New rules go at the end, so stored ledgers stay readable.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    # As above, but each character of a script without spaces is a word.
    ("little_text", "n_words + n_unspaced < 50"),
    ("dense_symbols", "10 * n_symbols > n_words + n_unspaced"),
    (
        "odd_spaced_words",
        "2 * n_unspaced < word_chars and (word_chars < 2 * n_words or word_chars - n_unspaced > 15 * n_words)",
    ),
)

#: Policy versions: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
    "v2": ("repeated_words", "repeated_lines", "little_text", "dense_symbols", "odd_spaced_words"),
}

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACES = re.compile(r"[\x20\x09-\x0D]")


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text; a null text measures zero throughout."""
    text = text or ""
    words = text.encode("utf-8").split()
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        end = 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    lines = [line for line in text.split("\n") if line.encode("utf-8").split()]
    return (
        len(words),
        len(text) - len(_SPACES.findall(text)),
        len(_SYMBOLS.findall(text)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        0 if text.isascii() else len(UNSPACED.findall(text)),
    )


def measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [measure_text(text) for text in texts],
        columns=[field.split()[0] for field in MEASUREMENTS.split(", ")],
    )


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct column ``doc``, with ``measured`` and ``failed``.

    ``measured`` holds the measurements and ``failed`` the bits of the failed
    rules. Null and empty texts have no words and fail ``few_words``. All
    rows and columns of ``docs`` are kept, whatever their names.
    """
    short_batches(docs.sparkSession)
    measured_by = F.pandas_udf(measure, MEASUREMENTS)
    bits = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, (_, condition) in enumerate(RULES)
    )
    measured = docs.select(
        F.struct("*").alias("doc"), measured_by(F.col(text)).alias("measured")
    ).select("doc", "measured", "measured.*")
    return measured.select("doc", "measured", F.expr(bits).alias("failed"))


def store_ledger(rows: DataFrame, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Write a ledger without its documents to the new folder ``path``.

    Returns the stored ``doc_id``, ``measured`` and ``failed``, on which
    :func:`passes` and :func:`ablation` work without reading texts again.
    """
    rows.select(F.col(f"doc.`{doc_id}`").alias("doc_id"), "measured", "failed").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does, from the ledger alone.

    One row per rule: ``rule``, ``n_failed`` (documents that fail it) and
    ``n_only`` (documents that would pass the policy without it). Documents
    are first counted per combination of bits, of which there are few.
    """
    mask = policy_mask(policy)
    combinations = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, (name, _) in enumerate(RULES)
        if name in POLICIES[policy]
    ]
    return (
        combinations.select("bits", "count", F.explode(F.array(*rules)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.expr("if(bits & r.bit <> 0, count, 0L)")).alias("n_failed"),
            F.sum(F.expr("if(bits = r.bit, count, 0L)")).alias("n_only"),
        )
    )
