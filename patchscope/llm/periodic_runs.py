"""Passages that repeat themselves with a fixed period, and texts without them.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal)
that no neighbouring word extends. Every run holds a Lyndon word of its
period's length which, in one of the two orders of the words, is the longest
Lyndon word that starts at its place. The lengths of those words for all places
come from the first phase of a suffix sorter that groups suffixes by them, run
once in each order. A run is then the stretch on which words that far apart are
equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.shared import short_batches

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_lengths(words: list[int]) -> list[int]:
    """For every place, the length of the longest Lyndon word starting there.

    Suffixes begin in groups by their first word. Groups are taken from the
    highest down. The nearest place to the left of a taken suffix that is in a
    lower group has a Lyndon word that goes on over the taken one, as often as
    the group holds it in a row. Those places then form groups of their own
    right above their old ones, more repeats higher.
    """
    size = len(words)
    length = [1] * size
    left, right = list(range(-1, size - 1)), list(range(1, size + 1))
    values = sorted(set(words))
    number = {value: at for at, value in enumerate(values)}
    group = [number[word] for word in words]
    members: list[list[int]] = [[] for _ in values]
    for place, at in enumerate(group):
        members[at].append(place)
    lower, upper = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
    top = len(values) - 1
    while top >= 0:
        extended: dict[int, int] = {}
        grown = 0
        for place in members[top]:
            if group[place] != top:
                continue  # it has moved to a higher group
            grown = length[place]
            before, after = left[place], right[place]
            if before >= 0:
                right[before] = after
                extended[before] = extended.get(before, 0) + 1
            if after < size:
                left[after] = before
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in extended.items():
            if group[place] != top:
                length[place] += times * grown
                moved.setdefault((group[place], times), []).append(place)
        for old, times in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[old, times])
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above >= 0:
                lower[above] = new
            for place in moved[old, times]:
                group[place] = new
        top = lower[top]
    return length


def repetitive_stretches(ids: np.ndarray, copies: int, shortest: int) -> list[tuple[int, int]]:
    """Places outside of which no run of ``copies`` periods can lie.

    In such a run, all words but those of the last period come again within a
    period. So a stretch of words is cut where one does not come again within
    its length divided by ``copies - 1``.
    """
    order = np.argsort(ids, kind="stable")
    again = np.full(len(ids), len(ids) + 1)
    same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    stretches = [(0, len(ids))]
    for _ in range(30):
        cut = []
        for start, end in stretches:
            far = start + np.flatnonzero(again[start:end] > (end - start) // (copies - 1))
            edges = np.concatenate(([start - 1], far, [end]))
            wide = np.flatnonzero(np.diff(edges) - 1 >= max(copies - 1, shortest - shortest // copies))
            cut += [(int(edges[at]) + 1, int(edges[at + 1])) for at in wide]
        if cut == stretches:
            break
        stretches = cut
    return [(start, min(len(ids), end + (end - start) // (copies - 1))) for start, end in stretches]


def find_runs(ids: np.ndarray, copies: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run has at least ``copies`` times its smallest period, three or more, and
    ``shortest`` words. With three, a Lyndon word of its first period is followed
    by an equal one.
    """
    roots: dict[int, list[int]] = {}
    for start, end in repetitive_stretches(ids, copies, shortest):
        part = ids[start:end]
        for ordered in (part, -part):
            periods = np.array(lyndon_lengths(ordered.tolist()))
            places = np.flatnonzero(np.arange(len(part)) + 2 * periods <= len(part))
            periods = periods[places]
            repeated = (part[places] == part[places + periods]) & (part[places + periods - 1] == part[places + 2 * periods - 1])
            for place, period in zip(places[repeated].tolist(), periods[repeated].tolist()):
                roots.setdefault(period, []).append(start + place)
    runs = set()
    for period, places in roots.items():
        equal = np.concatenate(([False], ids[:-period] == ids[period:], [False]))
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        holding = np.unique(np.searchsorted(starts, places, side="right") - 1)
        for at in holding[lengths[holding] >= max(shortest, copies * period)].tolist():
            runs.add((int(starts[at]), int(lengths[at]), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, one space between."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(words[at] for at in np.flatnonzero(~dropped))


def collapse_runs(
    docs: DataFrame, copies: int = 4, shortest: int = 6, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text of every document.

    Words are what ASCII white space separates; case counts. Null and blank
    texts have no runs and collapse to empty text. Rows are kept one by one, and
    no row meets another, so one task holds one batch of texts and nothing else.
    """
    if copies < 3:
        raise ValueError("a run must hold its period three times at least")
    short_batches(docs.sparkSession)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("runs", T.ArrayType(RUN)),
            T.StructField("collapsed", T.StringType()),
        ]
    )
    run_type = pa.struct([(name, pa.int64()) for name in RUN.names])

    def collapse(batches):
        for batch in batches:
            found, collapsed = [], []
            for value in batch.column(1).to_pylist():
                words = (value or "").encode().split()
                number: dict[bytes, int] = {}
                ids = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
                runs = find_runs(ids, copies, shortest) if len(ids) >= shortest else []
                found.append([dict(zip(RUN.names, run)) for run in runs])
                collapsed.append(without_repeats(words, runs).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(run_type)), pa.array(collapsed, pa.string())],
                names=schema.names,
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(collapse, schema)
