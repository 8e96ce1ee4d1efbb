"""The exact best matches of query vectors by integer inner product.

A score is the sum of partial scores, one for each list of components. Three
phases find the best sums without adding up every pair: the best entries of
every list give each query a score that its matches must reach; a vector that
reaches it has its share of it in at least one list, so only such entries are
collected; their other lists then settle the exact scores.

Vectors and queries travel in blocks, and every block of queries meets every
block of vectors once in each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.llm.shared import short_batches, stored
from patchscope.operators.snapshots import top_k

#: Components of a block at most, so that batches of blocks stay small, and
#: blocks of vectors that share one copy of the queries.
BLOCK = 1 << 16
SHARED = 512

#: Lower than any score, and the highest partial score, so that sums fit a long.
NOTHING = np.iinfo(np.int64).min
HIGHEST = 1 << 58

_BLOCKS = "size int, ids binary, vectors binary, least binary"


def integer_vectors(rows: DataFrame, scale: int, row_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector``, with each component as ``floor(scale * x)``.

    Rows without id or vector and those with a component that is null or not
    finite are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(row_id).isNotNull() & usable).select(
        F.col(row_id).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
    )


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows of ``id``, ``vector`` and ``least`` packed into blocks of one dimension."""

    def pack(batches):
        for batch in batches:
            ids, least = (batch.column(at).to_numpy(zero_copy_only=False).astype("<i8") for at in (0, 2))
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8")
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                for chosen in np.array_split(same, -(-len(same) * max(size, 1) // BLOCK)):
                    values = flat[offsets[chosen][:, None] + np.arange(size)]
                    small = np.abs(values.astype(float)).max(initial=0) < 1 << 15
                    packed = [ids[chosen], values.astype("<i2" if small else "<i8"), least[chosen]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in packed)],
                        names=["size", "ids", "vectors", "least"],
                    )

    return rows.select("id", "vector", "least").mapInArrow(pack, _BLOCKS)


def unpacked(block: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], "<i8")
    kind = "<i2" if len(block["vectors"]) == 2 * size * len(ids) else "<i8"
    return ids, np.frombuffer(block["vectors"], kind).reshape(len(ids), size), np.frombuffer(block["least"], "<i8")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, those beyond ``HIGHEST`` cut to it."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    for kind, exact in ((np.float32, 2**24), (np.float64, 2**53)):
        if most < exact:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    sums = a.astype(object) @ b.astype(object).T
    return np.clip(sums, -HIGHEST, HIGHEST).astype(np.int64)


def partial_scores(queries: np.ndarray, vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """Each list's scores of all queries and vectors."""
    parts = np.array_split(np.arange(vectors.shape[1]), lists)
    return [products(queries[:, part], vectors[:, part]) for part in parts]


def gathered(scores: list[np.ndarray], own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Queries and full scores of the ``k`` best vectors of every list."""
    k = min(k, own.shape[1])
    best = [np.argpartition(np.where(own, NOTHING, part), -k, axis=1)[:, -k:] for part in scores]
    places = np.sort(np.concatenate(best, axis=1), axis=1)
    again = np.zeros(places.shape, bool)
    again[:, 1:] = places[:, 1:] == places[:, :-1]
    rows = np.arange(len(own))[:, None]
    fine = ~again & ~own[rows, places]
    return np.nonzero(fine)[0], sum(part[rows, places] for part in scores)[fine]


def collected(scores: list[np.ndarray], own: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, places and full scores of the vectors that reach ``least``.

    Their share of it is reached in one list at least; only entries that do so
    are added up.
    """
    share = ((least + len(scores) - 1) // len(scores))[:, None]
    reached = scores[0] >= share
    for part in scores[1:]:
        reached |= part >= share
    query, place = np.nonzero(reached & ~own)
    total = sum(part[query, place] for part in scores)
    enough = total >= least[query]
    return query[enough], place[enough], total[enough]


def first_of_each(query: np.ndarray, total: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest totals of each query, smaller ids first."""
    order = np.lexsort((ids, -total, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def best_matches(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    lists: int = 2,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best.

    Ties go to the smaller id, and a query with fewer partners gets them all.
    Vectors are compared with those of their own dimension. A vector takes no
    part if it is null or holds a null or a component that is not finite. Rows
    with the query's own id are no matches of it. Scores are exact up to 2**58. Several query rows of one id
    are one query, with the least of their vectors; other repeated rows count
    one by one.
    """
    spark = rows.sparkSession
    short_batches(spark)
    nothing = F.lit(int(NOTHING)).alias("least")
    vectors = integer_vectors(rows, scale, row_id, vector)
    blocks = stored(in_blocks(vectors.select("*", nothing)), "vector-blocks")
    queries = integer_vectors(rows.where(is_query), scale, row_id, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(queries, "query-vectors")

    n_blocks = blocks.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = max(1, min(n_blocks, tasks), n_blocks // SHARED)
    placed = blocks.drop("least").withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))

    def meet(asked: DataFrame, compare, schema: str) -> DataFrame:
        """``compare`` applied to every block of ``asked`` with every block of vectors."""
        sent = in_blocks(asked).select(
            "size",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
            F.struct("ids", "vectors", "least").alias("asked"),
        )
        # Every slot gets all queries, so they must not gather at the driver for a broadcast.
        pairs = placed.join(sent.hint("merge"), ["size", "slot"]).select(
            "size", F.struct("ids", "vectors", F.lit(b"").alias("least")).alias("block"), "asked"
        )

        def run(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                for pair in batch.to_pylist():
                    ids, values, _ = unpacked(pair["block"], pair["size"])
                    query_ids, query, least = unpacked(pair["asked"], pair["size"])
                    yield compare(query_ids, least, ids, partial_scores(query, values, lists))

        return pairs.mapInArrow(run, schema)

    def gather(query_ids, least, ids, scores):
        query, total = gathered(scores, query_ids[:, None] == ids, k)
        first = first_of_each(query, total, total, k)
        return pa.RecordBatch.from_arrays([pa.array(query_ids[query[first]]), pa.array(total[first])], names=["id", "score"])

    def collect(query_ids, least, ids, scores):
        query, place, total = collected(scores, query_ids[:, None] == ids, least)
        first = first_of_each(query, total, ids[place], k)
        return pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query[first]]), pa.array(ids[place[first]]), pa.array(total[first])],
            names=["query_id", "vec_id", "score"],
        )

    seen = top_k(meet(queries.select("*", nothing), gather, "id long, score long"), ["id"], [F.desc("score")], k)
    cutoffs = seen.where(F.col("rank") == k).select("id", F.col("score").alias("least"))
    asked = queries.join(cutoffs.hint("merge"), "id", "left").select("id", "vector", F.coalesce("least", nothing).alias("least"))
    found = meet(asked, collect, "query_id long, vec_id long, score long")
    best = top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
