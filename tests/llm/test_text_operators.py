"""Text operators against brute force, the tokenizer libraries and odd rows."""

import base64
import hashlib
import itertools
import json
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from patchscope.llm import (
    byte_bpe,
    embedding_dedup,
    lattice_lm,
    line_dedup,
    long_lines,
    packing,
    quality_rules,
    simhash,
    token_counts,
    tool_calls,
    url_rules,
)
from patchscope.llm.components import connected_components
from patchscope.llm.shared import tokenizer_file

SCHEMA = "doc_id long, text string, node long, `size` string"
WORDS = [f"w{n}é" for n in range(400)]
LONG = " ".join(WORDS)

# Made-up documents: null, empty and blank texts, repeats, near copies, runs
# of white space, special tokens and one very long word.
TEXTS = [
    None, "", " \n\t ", LONG, LONG, LONG.replace("w7é", "changed"), "one two", "One  TWO", "a\n\n  b\x1cc  ",
    "x <|endoftext|> y", "ab" * 5000, "Tail spaces  ", "it's 1234 ½ ﬁ 日本語 🙂\r\n", "# * $ % & | < >" * 9,
    "\n".join([" ".join(WORDS[:20])] * 3 + [" ".join(WORDS[20:60])]),
    " ".join(WORDS[:20]).upper().replace("É", "é") + "\n" + " ".join(WORDS[20:39] + WORDS[40:60]),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, 1, "x") for at, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked):
    group = {node: node for node in nodes}
    while True:
        before = dict(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    links = [tuple(map(int, pair)) for pair in rng.integers(0, 300, (220, 2))] + [(n, n + 1) for n in range(400, 440)]
    found = connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(nodes)
    assert {r.node: r.component for r in found} == components(nodes, [x for x in links if x[0] != x[1]])


def test_quality_measurements(docs, empty):
    text = "a b c d a b c x\ny\ny\n#"
    assert quality_rules.measure_text(text) == (11, 11, 1, 4, 1, 6, 0)
    rows = quality_rules.ledger(docs)
    assert rows.count() == len(TEXTS) and rows.select("doc.*").columns == docs.columns
    kept = {r.doc_id for r in rows.where(quality_rules.passes("v1")).select("doc.doc_id").collect()}
    assert {3, 4, 5} <= kept and not kept & {0, 1, 2, 13}
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows, "v1").collect()}
    failed = [r.failed & quality_rules.policy_mask("v1") for r in rows.collect()]
    assert found["few_words"] == (sum(f & 1 for f in failed), sum(f == 1 for f in failed))
    assert quality_rules.ledger(empty).count() == 0


def test_policies_read_the_stored_ledger(spark, tmp_path):
    # Made-up texts: Japanese and Thai without spaces, too little of it, and English with and without a fault.
    texts = ["".join(chr(0x4E00 + 7 * n) for n in range(90)) + "。", "".join(chr(0x0E01 + n % 40) for n in range(80)), "日本語", LONG, LONG + " #" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.store_ledger(quality_rules.ledger(docs), str(tmp_path / "ledger"))
    assert rows.columns == ["doc_id", "measured", "failed"]

    def kept(policy):
        return {r.doc_id for r in rows.where(quality_rules.passes(policy)).collect()}

    assert kept("v1") == {3} and kept("v2") == {0, 1, 3}
    assert {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows, "v2").collect()} == {
        "repeated_words": (0, 0), "repeated_lines": (0, 0), "little_text": (1, 1), "dense_symbols": (1, 1), "odd_spaced_words": (0, 0)
    }


def test_similar_documents_match_brute_force(spark, docs, empty):
    rng = np.random.default_rng(5)
    base = int(rng.integers(0, 2**62))
    # A crowd of close fingerprints besides random ones.
    crowd = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 20, (120, 2))}
    prints = sorted(crowd | {int(n) for n in rng.integers(0, 2**62, 50)})
    rows = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    linked = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = {n: g for n, g in components(range(len(prints)), linked).items() if any(n in pair for pair in linked)}
    found = connected_components(simhash.near_fingerprints(rows)).collect()
    assert {r.node: r.component for r in found} == want
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == groups[3] == 3 and groups[7] == groups[6]
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicates(empty).count() == simhash.keep_first(empty).count() == 0


def test_shingle_hash_is_xxh64():
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)


def test_byte_bpe_matches_the_library_and_decodes(docs, empty):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode_texts(docs, path).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_packing_places_every_id_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {n: library.encode(text or "", add_special_tokens=False).ids + [0] for n, text in enumerate(TEXTS)}
    found = sorted(packing.pack(docs, path, capacity=128).collect(), key=lambda r: (r.sequence_id, r.offset))
    for row in found:
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
    for _, rows in itertools.groupby(found, lambda r: r.sequence_id):
        end = 0
        for row in rows:
            assert row.offset == end
            end += row.length
        assert end <= 128
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    assert packing.pack(empty, path).count() == 0


def test_patterns_leave_little_padding():
    rng = np.random.default_rng(2)
    lengths = 1 + rng.integers(0, 1023, 40_000)
    counts = {}
    for length in lengths:
        size = packing.size_class(int(length), 1024)
        counts[size] = counts.get(size, 0) + 1
    rows = packing.layout(counts, 1024)
    sequences = max(first + (end - start) // n for _, start, end, n, first, _ in rows)
    assert sequences < 1.02 * lengths.sum() / 1024
    assert sum(end - start for _, start, end, *_ in rows) == len(lengths)


def edits(a, b):
    """Word edits by the plain distance table."""
    row = list(range(len(b) + 1))
    for n, word in enumerate(a, 1):
        last, row = row, [n]
        for at, other in enumerate(b):
            row.append(min(last[at + 1] + 1, row[at] + 1, last[at] + (word != other)))
    return row[-1]


def without_repeated_lines(texts):
    seen, want = [], {}
    for at, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line_dedup.line_words(line)
            copy = len(words) >= 5 and any(edits(words, other) <= max(len(words), len(other)) // 10 for other in seen)
            if not copy:
                kept.append(line)
            if len(words) >= 5:
                seen.append(words)
        want[at] = None if text is None else "\n".join(kept)
    return want


def test_line_dedup_matches_brute_force(docs, empty):
    found = {r.doc.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert found == without_repeated_lines(TEXTS)
    assert line_dedup.dedup_lines(empty).count() == 0


def test_longer_lines_may_differ_in_more_words(spark):
    # Made-up lines: copies with about a tenth of their words changed, a
    # little more or less, beside lines that share one common passage.
    rng = np.random.default_rng(5)
    word = lambda: f"v{rng.integers(0, 10**6)}"
    texts = []
    for size in (18, 20, 29, 30, 57, 110):
        line = [word() for _ in range(size)]
        texts.append(" ".join(line))
        for changes in (2, size // 10, size // 10, size // 10 + 1):
            copy = list(line)
            for at in rng.choice(size, changes, replace=False):
                copy[at] = rng.choice(["", word(), f"{copy[at]} {word()}"])
            texts.append(" ".join(copy))
        texts.append(" ".join(WORDS[:9] + [word() for _ in range(size)]))
    want = without_repeated_lines(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()} == want
    assert 10 < sum(text == "" for text in want.values()) < 24


def test_a_long_line_is_found_behind_others_that_share_its_passages(spark):
    # Made-up lines: each part of the copied line also stands in an earlier,
    # otherwise different line.
    rng = np.random.default_rng(8)
    words = lambda n: [f"v{rng.integers(0, 10**6)}" for _ in range(n)]
    line = words(60)
    copy = line[:7] + words(1) + line[8:31] + line[32:50] + words(1) + line[50:]
    parts = [line[at : at + 12] + words(6) for at in range(0, 49, 3)]
    texts = [" ".join(found) for found in (*parts, line, copy)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert found == without_repeated_lines(texts) == dict(enumerate([*texts[:-1], ""]))


def test_sketches_of_copies_differ_in_two_bits_for_each_changed_word():
    # Made-up lines with up to eight words added, left out or replaced.
    rng = random.Random(5)
    for _ in range(200):
        line = [b"%d" % rng.randrange(3000) for _ in range(80)]
        copy = list(line)
        for _ in range(8):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [b"%d" % rng.randrange(3000)] * rng.randrange(2)
        other = [b"%d" % rng.randrange(3000) for _ in range(80)]
        lines = [line, copy, [], other]
        bits = np.unpackbits(long_lines.sketches(lines, long_lines.word_hashes(lines)).view(np.uint8), axis=1)
        assert (bits[0] != bits[1]).sum() <= 2 * long_lines.word_edits(line, copy)
        assert (bits[0] != bits[3]).sum() > 16 and not bits[2].any()


def test_line_dedup_counts_characters_where_words_have_no_spaces(spark):
    # Made-up lines: a repeated sentence, a copy with one other character and
    # a repeated heading.
    line = "这个句子没有空格但是它比五个词长得多"
    texts = [f"{line}\n版权所有違者必究", line, line.replace("五", "六"), "版权所有違者必究"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert found == {0: texts[0], 1: "", 2: "", 3: texts[3]}


def test_nine_word_lines_are_copies_only_of_ten_word_ones():
    nine, ten = " ".join(WORDS[:9]), " ".join(WORDS[:10])
    assert line_dedup.are_copies(nine, ten)
    assert not line_dedup.are_copies(nine, " ".join(WORDS[:8] + WORDS[9:10]))


def test_token_counts_match_the_library_and_use_the_cache(spark, docs, empty, scratch):
    import sentencepiece

    model, cache = tokenizer_file("piece_bpe_32k.model"), f"{scratch}/cache"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = {n: len(library.encode(text or "")) for n, text in enumerate(TEXTS)}
    for _ in range(2):
        found = token_counts.count_tokens(docs, model, cache)
        assert {r.doc_id: r.n_tokens for r in found.collect()} == want
        assert spark.read.parquet(cache).count() == len({text or "" for text in TEXTS})
    assert token_counts.count_tokens(empty, model, cache).count() == 0


def test_likelihood_sums_over_segmentations(docs, empty):
    scores = {b"a": -1.0, b"b": -1.0, b"ab": -1.5, b"c": -2.0}
    want = 10**-4.0 + 10**-3.5
    assert 10 ** lattice_lm.spelled(b"abc", scores, 0.0, 2) == pytest.approx(want)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = lattice_lm.score_texts(docs, F.col("doc_id") == 7, path).collect()
    train = [lattice_lm.tokens_of(text) for at, text in enumerate(TEXTS) if at != 7]
    counts = {}
    for word in itertools.chain.from_iterable(train):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for row in rows:
        tokens = lattice_lm.tokens_of(TEXTS[row.doc_id])
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(t in counts for t in tokens)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert lattice_lm.score_texts(empty, F.lit(False), path).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.12).astype("float32")
    vectors[50] = vectors[51] = vectors[52]
    labels = rng.integers(0, 2, 300)
    rows = [(n, v.tolist(), int(label)) for n, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, vectors[0].tolist(), None), (304, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(frame).collect()}
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = (np.einsum("ik,jk->ij", units, units) >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    groups = components(range(300), np.argwhere(close).tolist())
    assert close.sum() > 100 and len(found) == 305
    assert {n: (found[n].n_links, found[n].component_id) for n in range(300)} == {n: (close[n].sum(), groups[n]) for n in range(300)}
    assert all(found[n].n_links == 0 and found[n].kept for n in range(300, 305))
    assert embedding_dedup.near_vectors(frame.where("vec_id > 999")).count() == 0


def test_near_vectors_of_other_dimensions_and_repeated_rows(spark):
    rows = [(n, [1.0, n / 100], 0) for n in range(3)] + [(n, [1.0, float(n), 0.0], 0) for n in range(10, 15)]
    rows += [(20, [0.0, 0.0, 1.0], 0)] * 2 + [(None, [1.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [(r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(frame).collect()]
    assert [r for r in found if r[0] is None] == [(None, 0, None)] and len(found) == len(rows)
    assert sorted(r for r in found if r[0] is not None and r[0] < 3) == [(0, 2, 0), (1, 2, 0), (2, 2, 0)]
    assert [r for r in found if r[0] == 20] == [(20, 1, 20)] * 2


def test_distant_blocks_are_not_joined(spark, monkeypatch):
    rng = np.random.default_rng(6)
    joined = spark.sparkContext.accumulator(0)
    plain = embedding_dedup.join_blocks

    def counted(a, b, same, similarity):
        joined.add(len(a) + (0 if same else len(b)))
        return plain(a, b, same, similarity)

    monkeypatch.setattr(embedding_dedup, "BLOCK_BITS", 4)
    monkeypatch.setattr(embedding_dedup, "join_blocks", counted)

    def copies_per_vector(groups):
        # Every group of close vectors lies apart from the others.
        centres = rng.normal(size=(groups, 16))
        rows = [(n, (centres[n % groups] + rng.normal(size=16) * 0.02).tolist(), 0) for n in range(groups * 20)]
        before = joined.value
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        embedding_dedup.near_vectors(frame).count()
        return (joined.value - before) / len(rows)

    small, large = copies_per_vector(20), copies_per_vector(80)
    assert 1 <= small and large < 2 * small


def test_url_rules_match_a_plain_search(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("com/de/", "block"), ("b.com/", "allow")]
    urls = [None, "", "a.org/x/1", "http://A.org/x/1", "https://www.a.org/x", "ftp://a.org", "http://q.com/de/?a=/x", "x://b.com/de/",
            "http://bb.com/", "http://org/#", "http://net/x/"] + [f"http://h{n}.a{n % 7}.org/x/{n}" for n in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(found) == len(urls)
    for row in found:
        rest = (urls[row.page_id] or "").partition("://")[2]
        end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if ("." + host).endswith("." + r[0].partition("/")[0]) and path.startswith("/" + r[0].partition("/")[2])]
        rule = max(fits, key=lambda r: len(r[0]), default=(None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *rule)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain out of order, a circle, a repeat and bad arguments.
    calls = [
        (1, "c", 1, "add", '{"b": 2, "a": 1}', "b"), (1, "b", 5, "add", '{"a": "x", "b": 2}', "a"),
        (1, "a", 9, "add", "not json", None), (1, "a", 9, "add", "not json", None),
        (2, "x", 1, "add", '{"a": 1, "z": 0}', "y"), (2, "y", 2, "none", "{}", "x"), (2, None, 3, "add", "{}", None),
    ]
    results = [(1, "c", 2, "3"), (1, "c", 3, "4"), (1, "b", 6, None), (2, "lost", 7, "5"), (3, None, 8, "6")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "chat long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "chat long, call_id string, turn long, content string"),
        spark.createDataFrame(
            [("add", [("a", "integer", True), ("b", "number", True)])],
            "name string, parameters array<struct<name string, type string, required boolean>>",
        ),
    )
    rows = {(r.chat, r.call_id): r for r in found.collect()}
    assert {key: (r.position, r.n_results, r.errors) for key, r in rows.items()} == {
        (1, "a"): (0, 0, ["invalid arguments", "no result"]),
        (1, "b"): (1, 1, ["mistyped a"]),
        (1, "c"): (2, 2, []),
        (2, "x"): (None, 0, ["missing b", "unknown z", "no result"]),
        (2, "y"): (None, 0, ["unknown tool", "no result"]),
        (2, None): (None, 0, ["missing a", "missing b", "no identifier"]),
        (2, "lost"): (None, 1, ["no call"]),
        (3, None): (None, 1, ["no identifier"]),
    }
    line = json.loads(rows[1, "c"].json)
    assert list(line) == sorted(line) and line["arguments"] == '{"a":1,"b":2}' and line["result"] == "3"
