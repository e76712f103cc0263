"""Exact nearest vectors by inner product, reading sorted component lists only as far as the bounds ask for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadonce.llm.common import ready

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
#: Scores beyond 64 bits count as this, or as less than nothing by as much.
MOST = 2 ** 63 - 1
#: Shares of each sorted list read before the bounds are compared again.
DEPTHS = (0.25, 0.5, 0.75)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> list[np.ndarray]:
    """For each query the rows of ``vectors`` that can be among its ``k`` highest inner products.

    Every component is a list of the rows sorted by it. A query reads the lists from the end that raises its score,
    in step and never at random. What it has read gives a row's score so far; each list's unread values lie between the
    last one read and the far end, which gives the row's lower and upper bound. Reading stops for a query once no row
    outside the best ``k`` lower bounds can exceed them or, at the end of the lists, once all is known. ``own`` has
    for each query the first of the rows that carry its own id, which do not count, and the one after the last.
    """
    n = len(vectors)
    order = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
    left = np.arange(len(queries))
    for depth in (*DEPTHS, 1.0):
        read = min(n, max(k, int(n * depth)))
        high, low = rank >= n - read, rank < read  # read from the top for positive weights, from the bottom for others
        far = order[0], order[-1]
        edge = order[n - read], order[read - 1]
        known = np.where(high, vectors, 0) @ up[left].T + np.where(low, vectors, 0) @ down[left].T
        unread_high, unread_low = (~high).astype(float), (~low).astype(float)
        least = known + unread_high @ (up[left] * far[0]).T + unread_low @ (down[left] * far[1]).T
        most = known + unread_high @ (up[left] * edge[0]).T + unread_low @ (down[left] * edge[1]).T
        for column, (begin, end) in enumerate(own[left]):
            least[begin:end, column] = most[begin:end, column] = -np.inf
        floor = np.partition(least, n - k, axis=0)[n - k] if n > k else np.full(len(left), -np.inf)
        can = most >= floor
        # Few enough candidates are cheaper to resolve than to read on for.
        done = (can.sum(axis=0) <= 4 * k) | (depth == 1.0)
        for column in np.flatnonzero(done):
            rows = np.flatnonzero(can[:, column])
            found[left[column]] = rows[most[rows, column] > -np.inf]
        left = left[~done]
        if not len(left):
            break
    return found


def nearest(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` vectors of highest inner product, ties to the smaller id.

    Components become floor(scale * component), so scores are whole numbers. ``is_query`` is the condition that makes
    a row a query as well. Rows with a null id, no vector, or a null or non-finite component take no part; vectors of
    different lengths are never compared. Scores beyond 64 bits are cut to the nearest number within. Rows that repeat an id are each a
    candidate, but none for their own id; if that is a query, what they find is ranked together.

    Blocks of queries meet blocks of vectors, so that memory is bounded however many there are; each meeting returns
    its own best rows, and only those are ranked.
    """
    spark = ready(vectors.sparkSession)
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), scaled.alias("v"), is_query.alias("q"), F.size(vector_column).alias("size"))
    n, asked = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("q").cast("long")), F.lit(0))).first()
    across, down = -(-max(asked, 1) // QUERY_BLOCK), -(-max(n, 1) // VECTOR_BLOCK)
    blocks = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # An int like the others: Spark sends a long of the same value to another partition, where the blocks would miss each other.
    block = lambda count, *by: F.pmod(F.xxhash64("id", *by), F.lit(count)).cast("int")
    queries = rows.where("q").select("id", "v", "size", block(across).alias("a"), blocks(down).alias("b"))
    others = rows.select("id", "v", "size", block(down, F.lit(1)).alias("b"), blocks(across).alias("a"))

    def meet(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        if asking.empty or held.empty or not asking["size"].iat[0]:
            return none
        q, v, ids = np.floor(np.stack(asking["v"])), np.floor(np.stack(held["v"])), held["id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        v, ids = v[by_id], ids[by_id]
        own = np.c_[np.searchsorted(ids, asking["id"]), np.searchsorted(ids, asking["id"], side="right")]
        if np.abs(q).max() * np.abs(v).max() * q.shape[1] < 2 ** 53:
            candidates = best_in_block(q, v, k, own)
        else:  # beyond what doubles add exactly: Python's whole numbers, for every row
            q, v = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (q, v))
            candidates = [np.r_[0:begin, end:len(ids)] for begin, end in own]
        out = []
        for query, weights, rows in zip(asking["id"], q, candidates):
            score = v[rows] @ weights
            if score.dtype == object:
                score = np.array([min(max(s, -MOST), MOST) for s in score], np.int64)
            score = score.astype(np.int64)
            top = np.lexsort((ids[rows], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[rows][top], "score": score[top]}))
        return pd.concat([none, *out])

    met = queries.groupBy("size", "a", "b").cogroup(others.groupBy("size", "a", "b")).applyInPandas(
        meet, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
