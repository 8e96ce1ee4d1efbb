"""Aligned tokens against the tokenizer libraries on whole texts."""

import hashlib
from collections import Counter, defaultdict

import pytest

from patchscope.llm import queries, token_alignment
from patchscope.llm.shared import tokenizer_file

# Made-up texts: none, empty, white space in all places, special tokens, bytes
# that only fall-back tokens cover, a character that stands for a space, repeats.
TEXTS = [
    None, "", " ", "  ", "one", " one", "one  two", "one two ", "one\n two\t three", "a  b  c", "<|endoftext|> </s> <s>",
    "日本語 🙂 ﬁ\r\n", "x▁y", "good x▁y good", "it's 1234567 don't", "word " * 300, "antidisestablishmentarianism" * 40, "one two", "one two", "\x00 \x1c a",
]


def plain_alignment(texts):
    """Per text its counts and groups, found by walking along both token lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    alphabet = token_alignment.byte_level_alphabet()
    groups, links = [], []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(one, bytes(alphabet[letter] for letter in a.id_to_token(one))) for one in ids])
            pieces = [(one, b.id_to_piece(one)) for one in b.encode(text)]
            sides.append([(one, bytes([int(p[1:-1], 16)]) if b.is_byte(one) else p.replace("▁", " ").encode()) for one, p in pieces])
        if not text or any(b"".join(part for _, part in side) != (" " + text).encode() for side in sides):
            groups.append(None)
            links.append([])
            continue
        spans = []
        for side in sides:
            end, ends = 0, []
            for one, part in side:
                ends.append((end, end + len(part), one))
                end += len(part)
            spans.append(ends)
        shared = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        at = [0, *shared]
        groups.append([
            tuple([one for start, end, one in side if low <= start and end <= high] for side in spans) for low, high in zip(at, shared)
        ])
        links.append([(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f)])
    count = Counter(pair for one in links for pair in set(one))
    highest = defaultdict(int)
    for (x, _), held in count.items():
        highest[x] = max(highest[x], held)
    for group, linked in zip(groups, links):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in group) if group else None
        sizes = [sum(len(pair[side]) for pair in group or []) for side in (0, 1)]
        best = sum(count[pair] == highest[pair[0]] for pair in linked)
        yield (*sizes, len(group or []), len(linked), best, sum(count[pair] for pair in linked), text)


@pytest.mark.parametrize("common", [1_000_000, 40, 0])
def test_alignment_matches_the_libraries(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rows = [(at, text, 1, "x") for at, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int, `row` string").repartition(3)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = {row.doc_id: tuple(row)[1:] for row in token_alignment.align_tokens(docs, *files).collect()}
    assert [found[at] for at in range(len(TEXTS))] == list(plain_alignment(TEXTS))
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_query_returns_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    short = {row.doc_id for row in docs if len(row.text or "") < 1500}
    found = {row.doc_id: row for row in queries.aligned_tokens(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc, expected in zip(docs, plain_alignment([row.text if row.doc_id in short else None for row in docs])):
        if doc.doc_id in short:
            row = found[doc.doc_id]
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == expected[:4]
            assert row.groups_sha256 == (hashlib.sha256(expected[6].encode()).hexdigest() if expected[6] else "")
