"""Exact search for the vectors with the highest inner products.

Queries and candidates meet in the cells of a grid, each small enough for one
task.  A cell stores its candidates by dimension.  It adds up scores one block
of dimensions after the other and, after each block, keeps only candidates
whose remaining mass could still lift them among the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one cell: queries by candidates.
CELL = (16384, 8192)
#: Dimensions added between two prunings.
BLOCK = 32
#: Queries whose first block is computed in one matrix product.
TOGETHER = 64


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``query_id, ids, scores`` of each query's ``k`` best candidates, ties to smaller ids."""
    heavy_first = np.argsort(-(vectors**2).sum(0), kind="stable")
    queries, vectors = queries[:, heavy_first], vectors[:, heavy_first]
    by_dimension = np.ascontiguousarray(vectors.T)
    ends = range(BLOCK, vectors.shape[1] + BLOCK, BLOCK)
    rest = {end: np.sqrt((by_dimension[end:] ** 2).sum(0)) for end in ends}
    for at, (query_id, query) in enumerate(zip(query_ids, queries)):
        if at % TOGETHER == 0:  # all candidates take part in the first block
            opening = queries[at : at + TOGETHER, :BLOCK] @ by_dimension[:BLOCK]
        alive = np.flatnonzero(ids != query_id)
        scores, least = opening[at % TOGETHER, alive], -np.inf
        for end in ends:
            if end > BLOCK:
                scores += query[end - BLOCK : end] @ by_dimension[end - BLOCK : end, alive]
            if len(alive) <= k or end >= len(query):
                continue
            # The whole scores of the k leaders are a floor that any result must reach.
            leaders = alive[np.argpartition(scores, -k)[-k:]]
            least = max(least, (vectors[leaders] @ query).min())
            most = scores + np.linalg.norm(query[end:]) * rest[end][alive]
            kept = most + 0.5 >= least  # scores are whole numbers, so rounding can't lose a tie
            alive, scores = alive[kept], scores[kept]
        order = np.lexsort((ids[alive], -scores))[:k]
        yield query_id, ids[alive][order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with rows of other ids.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    products sum up to less than 2**53.  Returns ``query_id, rank`` (from 1)``,
    vec_id, score``, ties to the smaller ``vec_id``; all candidates if there are
    fewer than ``k``.  Only vectors of the same length are compared.  Rows without
    an id take no part, and of several rows with one id the greatest vector counts.
    """
    queries, vectors = (
        df.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("vector").alias("vector")) for df in (queries, vectors)
    )
    stripes = [max(1, -(-df.count() // most)) for df, most in zip((queries, vectors), CELL)]

    def cells(df: DataFrame, own: int) -> DataFrame:
        """Each row in its own stripe, once for every stripe of the other table."""
        place = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in stripes]
        place[own] = F.pmod(F.xxhash64("vec_id"), F.lit(stripes[own])).cast("int")
        return df.select(
            "vec_id", "vector", F.size("vector").alias("width"), place[0].alias("query_stripe"), place[1].alias("stripe")
        ).groupBy("width", "query_stripe", "stripe")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        matrix = lambda df: np.stack(df["vector"]).astype("float64")
        found = best_in_cell(matrix(asked), asked["vec_id"].to_numpy(), matrix(held), held["vec_id"].to_numpy(), k)
        return pd.concat(
            pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype("int64")})
            for query_id, ids, scores in found
        )

    found = cells(queries, 0).cogroup(cells(vectors, 1)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector`` with each component times ``scale``, rounded down.

    Leaves out rows whose ``embedding`` is null, empty or holds a component that
    is null or not finite.
    """

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where((F.size("embedding") > 0) & F.forall("embedding", usable)).select("vec_id", whole.alias("vector"))
