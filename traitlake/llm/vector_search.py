"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards, and each shard is searched through a ball
tree: every node holds its vectors' centre and radius, from which follows the
largest inner product that a query can reach inside it. Nodes are opened in the
order of that bound, and those that cannot reach a query's current k-th score
are skipped. A query first searches the shard it lies in; the k-th score found
there goes with it to all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitlake.llm.shared import save

#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53
NO_ID = np.iinfo(np.int64).max


class BallTree:
    """Vectors of whole numbers in nested balls of halving size."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, leaf: int = 256):
        self.vectors, self.ids, self.rows = vectors, ids, rows
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, tuple[int, int] | None]] = []
        self._add(np.arange(len(vectors)), leaf)

    def _add(self, members: np.ndarray, leaf: int) -> int:
        here = self.vectors[members]
        centre = here.mean(axis=0)
        away = np.linalg.norm(here - centre, axis=1)
        place = len(self.nodes)
        self.nodes.append((centre, away.max(), members, None))
        if len(members) > leaf and away.max() > 0:
            # Halves along the line from the centre to the farthest vector; copies may stand on both sides.
            order = np.argsort(here @ (here[away.argmax()] - centre), kind="stable")
            parts = np.array_split(members[order], 2)
            self.nodes[place] = (centre, away.max(), members[:0], tuple(self._add(part, leaf) for part in parts))
        return place

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids), k a query: its best vectors but row ``own``; -inf where fewer reach ``floor``."""
        norms = np.linalg.norm(queries, axis=1)
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), NO_ID)
        floor = floor.copy()
        heap = [(0.0, 0, np.arange(len(queries)))]
        while heap:
            _, place, who = heappop(heap)
            centre, radius, members, children = self.nodes[place]
            reach = self._reach(queries[who], norms[who], centre, radius)
            who = who[reach >= floor[who]]
            if not len(who):
                continue
            if children:
                for child in children:
                    reach = self._reach(queries[who], norms[who], *self.nodes[child][:2])
                    heappush(heap, (-reach.max(), child, who))
                continue
            found = products(queries[who], self.vectors[members])
            found[own[who][:, None] == self.rows[members]] = -np.inf
            better = (found >= floor[who][:, None]).any(axis=1)
            who, found = who[better], found[better]
            every = np.concatenate([scores[who], found], axis=1)
            names = np.concatenate([ids[who], np.broadcast_to(self.ids[members], found.shape)], axis=1)
            best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[who], ids[who] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
            floor[who] = np.maximum(floor[who], scores[who, -1])
        return scores, ids

    @staticmethod
    def _reach(queries: np.ndarray, norms: np.ndarray, centre: np.ndarray, radius: float) -> np.ndarray:
        # A little more than the bound, for what rounding takes off.
        return queries @ centre + norms * radius + 1e-9 * norms * (np.linalg.norm(centre) + radius) + 1e-9


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as doubles can hold them."""
    if len(queries) and np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] >= EXACT:
        raise ValueError("components are too large for exact scores; use a smaller scale")
    return queries @ vectors.T


def _search_shards(rows: DataFrame, width: int, scale: float, k: int) -> DataFrame:
    """(row, query_id, vec_id, score): what each query finds in the shard it is sent to.

    ``rows`` holds shard, row, id, vector and floor; a NULL ``floor`` marks the shard's own vectors.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, tree = None, [], None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            asks = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
            values = np.floor(scale * batch["vector"].flatten().to_numpy().reshape(len(shards), width))
            ids, places = batch["id"].to_numpy(), batch["row"].to_numpy()
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for part in np.split(np.arange(len(shards)), edges):
                if not len(part):
                    continue
                if shards[part[0]] != at:
                    at, waiting, tree = shards[part[0]], [], None
                if not asks[part[0]]:
                    waiting.append((values[part], ids[part], places[part]))
                    continue
                if tree is None:
                    tree = BallTree(*map(np.concatenate, zip(*waiting)))
                for some in np.array_split(part, -(-len(part) // 2048)):
                    floor = batch["floor"].to_numpy(zero_copy_only=False)[some]
                    scores, names = tree.search(values[some], places[some], floor, k)
                    hit = np.isfinite(scores)
                    owner = np.repeat(some, k).reshape(-1, k)[hit]
                    columns = (places[owner], ids[owner], names[hit], scores[hit].astype(np.int64))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", "query_id", "vec_id", "score"])

    # The vectors of a shard come before its queries.
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("floor").isNotNull())
    return dealt.mapInArrow(search, "row long, query_id long, vec_id long, score long")


def nearest_by_product(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding",
    shard_rows: int = 200_000,
) -> DataFrame:
    """One row per query and rank: query_id, rank (from 1), vec_id and score.

    Queries are the rows of ``vectors`` where ``is_query`` holds; each one is
    compared with every row but itself. Components count as
    ``floor(scale * x)``, so scores are whole numbers and equal ones go by the
    smaller id. With fewer than ``k`` other rows, all are listed. Vectors that
    are NULL or hold a NULL or non-finite component, and rows without an id,
    take no part; shorter vectors count as ended by zeros. Repeated rows are
    rows of their own. Raises an error where a score would not be exact.

    Shards hold about ``shard_rows`` vectors, which bounds a task's memory.
    """
    valid = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = save(
        vectors.where(valid & F.col(key).isNotNull()).select(
            F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
            F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    size = rows.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width, shards = max(size.width, 1), max(-(-size.rows // shard_rows), 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    own_shard = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    rows = rows.select(own_shard.alias("shard"), "row", "id", filled.alias("vector"), "asks")
    stored = rows.drop("asks").withColumn("floor", F.lit(None).cast("double"))
    queries = rows.where("asks").drop("asks")

    found = _search_shards(stored.unionByName(queries.withColumn("floor", F.lit(float("-inf")))), width, scale, k)
    if shards > 1:
        found = save(found, "own_shard_results")
        floors = found.groupBy("row").agg(F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("floor"))
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != F.col("shard")))
        sent = queries.join(floors, "row", "left").select(
            others.alias("shard"), "row", "id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")
        )
        found = found.unionByName(_search_shards(stored.unionByName(sent), width, scale, k))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
