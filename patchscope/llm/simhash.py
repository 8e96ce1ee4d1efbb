"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint is cut into blocks. Two fingerprints that differ in few bits
agree on some blocks entirely, so only documents that share such blocks are
compared, by a join on the blocks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.components import connected_components
from patchscope.llm.shared import short_batches, stored

SEED = 42

#: Up to so many fingerprints that agree on their blocks are compared pair by
#: pair; larger groups are linked through their neighbours of one bit.
PAIRWISE = 32


def fingerprint(text: str | None, words: int = 3) -> int:
    """The similarity fingerprint of one text, as an unsigned number.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set
    if it is set in over half of the XXH64 hashes of all shingles of
    ``words`` words. A shorter text is one shingle; without words it is 0.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[at:] for at in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits).view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every document."""
    short_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [fingerprint(text, words) for text in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("fingerprint"))


def near_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of close fingerprints.

    ``prints`` has distinct fingerprints in ``fingerprint`` and a node number
    in ``node``. Every pair within ``distance`` (at most 2) bits is linked,
    directly or through others within that distance.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2 bits")
    if not distance:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    count = distance + 2
    edges = [64 * at // count for at in range(count + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    shared = [sum(chosen) for chosen in combinations(blocks, count - distance)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in shared]
    keyed = prints.select(
        "node",
        "fingerprint",
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(at).alias("blocks"),
                        F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"),
                    )
                    for at, mask in enumerate(signed)
                )
            )
        ).alias("key"),
    ).select("node", "fingerprint", "key.blocks", "key.value")
    sizes = keyed.groupBy("blocks", "value").agg(F.count("*").alias("size")).where("size > 1")
    grouped = stored(keyed.join(sizes, ["blocks", "value"]), "blocks")

    few = grouped.where(F.col("size") <= PAIRWISE)
    x, y = few.alias("x"), few.alias("y")
    close = F.expr(f"bit_count(x.fingerprint ^ y.fingerprint) <= {distance}")
    pairs = x.join(
        y,
        (F.col("x.blocks") == F.col("y.blocks"))
        & (F.col("x.value") == F.col("y.value"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & close,
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    many = grouped.where(F.col("size") > PAIRWISE).select("node", "fingerprint").distinct()
    flips = [0] + [1 << bit if bit < 63 else -(1 << 63) for bit in range(64)]
    if distance == 2:
        # Two fingerprints within two bits have a common neighbour within one
        # bit of each. At most 65 fingerprints have the same neighbour.
        near = many.select(
            "node",
            F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("near"),
        )
        hubs = near.groupBy("near").agg(F.collect_list("node").alias("nodes")).where("size(nodes) > 1")
        linked = hubs.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a <> b")
    else:
        near = many.select(
            "node",
            "fingerprint",
            F.explode(F.transform(F.array(*map(F.lit, flips[1:])), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("near"),
        )
        linked = near.alias("x").join(many.alias("y"), F.col("x.near") == F.col("y.fingerprint")).select(
            F.col("x.node").alias("a"), F.col("y.node").alias("b")
        )
    return pairs.union(linked)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``,
    the smallest id that can be reached over links of at most ``distance``
    differing bits. Ids must be whole numbers. Texts that are null, empty or
    without words have fingerprint 0 and are linked like others. Rows are all
    kept, repeated ones too; a null id is never the smallest unless its group
    has no other.
    """
    prints = stored(fingerprints(docs, doc_id, text, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("first_id"))
    nodes = nodes.select("fingerprint", "first_id", F.col("fingerprint").alias("node"))
    groups = connected_components(near_fingerprints(nodes.select("fingerprint", "node"), distance))
    joined = nodes.join(groups, "node", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    joined = stored(joined, "groups")
    smallest = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    Columns are unchanged. Rows with the same id are one document and stay or
    go together. Documents with a null id are kept, as nothing names the one
    to drop.
    """
    kept = near_duplicates(docs, doc_id, text, words, distance).where("doc_id = component_id")
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("kept_id"))
    named = rows.where("kept_id is not null").join(kept, "kept_id", "left_semi").select("doc")
    return named.union(rows.where("kept_id is null").select("doc")).select("doc.*")
