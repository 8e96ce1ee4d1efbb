"""Runs and collapsed texts against a plain search for periods."""

import hashlib
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patchscope.llm import periodic_runs, queries

SCHEMA = "doc_id long, text string, runs int, `size` string"

# Made-up texts: none, blank, one word over and over, nested repeats, runs that
# touch each other, words in other cases and white space that is no ASCII one.
TEXTS = [
    None, "", " \n\t", "ha " * 7, "ha " * 5, "one two three " * 4, "one two three " * 4 + "one two", "x y x y x y x y " * 5 + "x x x x x x",
    "a b a b a b a b c a b a b a b a b c " * 4, "No no No no No no No no", "a b " * 8, "\x1ca " * 9 + "end", "é ü\n" * 2000, "plain text without any repeat",
]


def plain_runs(words, copies=4, shortest=6):
    found = []
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(
                all(words[at] == words[at + p] for at in range(start, start + length - p)) for p in range(1, period)
            ) if length >= max(shortest, copies * period) else True
            if not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@given(st.lists(st.integers(0, 3), max_size=14))
@settings(max_examples=300, deadline=None)
def test_lyndon_lengths_match_the_definition(words):
    def lyndon(word):
        return all(word < word[cut:] for cut in range(1, len(word)))

    expected = [max(end - at for end in range(at + 1, len(words) + 1) if lyndon(words[at:end])) for at in range(len(words))]
    assert periodic_runs.lyndon_lengths(words) == expected


@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 6)), max_size=6), st.sampled_from([(4, 6), (3, 1)]))
@settings(max_examples=300, deadline=None)
def test_runs_match_a_plain_search(blocks, limits):
    words = [word for block, times in blocks for word in block * times]
    assert periodic_runs.find_runs(np.array(words, np.int64), *limits) == plain_runs(words, *limits)


def test_reports_of_odd_texts(spark):
    rows = [(at, text, 1, "x") for at, text in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = queries.run_report(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [word.decode() for word in (TEXTS[row.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2])) if runs else (None,) * 3
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(word for at, word in enumerate(words) if at not in dropped)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert queries.run_report(docs.limit(0)).count() == 0
