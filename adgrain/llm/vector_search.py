"""Exact search for the vectors of largest inner product, by a Voronoi join.

All vectors go to the cell of their nearest pivot. What is known of each cell
(its pivot, its radius, the number and the lengths of its vectors) bounds the
scores between two cells, so that a group of queries needs only those cells
that may hold one of its best scores. Large cells are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adgrain.sources.shared import staged

#: Vectors taken as pivots: those with the smallest hashes.
PIVOTS = 8
#: Numbers in the vectors of one block. Each vector is sent once to every block it is compared with.
BLOCK_VALUES = 2**22


def _whole(vectors: pd.Series) -> pd.DataFrame:
    """The vectors times 64, rounded down, and their largest size; none for those with a missing or non-finite part."""
    found = []
    for vector in vectors:
        whole = None if vector is None else np.floor(64 * np.asarray(vector, np.float64))
        good = whole is not None and len(whole) and np.isfinite(whole).all()
        found.append((whole.tobytes(), np.abs(whole).max()) if good else (None, None))
    return pd.DataFrame(found, columns=["vector", "top"])


def _placed(pivots: np.ndarray, kind: str):
    """The cell of each vector, its distance from the pivot, and its parts as numbers of type ``kind``."""

    def placed(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in vectors:
            v = np.stack([np.frombuffer(b) for b in batch]) if len(batch) else np.zeros((0, pivots.shape[1]))
            away = ((v[:, None] - pivots[None]) ** 2).sum(axis=2) ** 0.5
            cell = away.argmin(axis=1)
            short = [row.tobytes() for row in v.astype(kind)]
            yield pd.DataFrame({"cell": cell, "away": away[np.arange(len(v)), cell], "vector": short})

    return F.pandas_udf(placed, "cell int, away double, vector binary")


def needed_cells(pivots: np.ndarray, queries: pd.DataFrame, data: pd.DataFrame, k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) that must be compared, from one summary row per cell.

    With q at most r from pivot p, and x at most s from pivot o, the product
    q.x differs from p.o by at most r|o| + s|p| + rs.
    """
    needed = []
    size = np.linalg.norm(pivots, axis=1)
    cells, count, radius = data["cell"].to_numpy(), data["n"].to_numpy(), data["radius"].to_numpy()
    for cell, around in zip(queries["cell"], queries["radius"], strict=True):
        middle = pivots[cells] @ pivots[cell]
        slack = around * size[cells] + radius * size[cell] + around * radius
        order = np.argsort(-(middle - slack), kind="stable")
        # k candidates besides the query itself surely reach this score.
        enough = np.searchsorted(np.cumsum(count[order]), k + 1)
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        needed += [(int(cell), int(c)) for c in cells[middle + slack >= least - 1e-6]]
    return needed


def _best(k: int, kind: str):
    matrix = lambda vectors: np.stack([np.frombuffer(b, kind) for b in vectors]).astype(np.float64)

    def best(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or data.empty:
            return pd.DataFrame(columns=columns)
        data = data.sort_values("vec_id")
        ids, v = data["vec_id"].to_numpy(), matrix(data["vector"])
        found = []
        for first in range(0, len(queries), 64):
            part = queries.iloc[first : first + 64]
            scores = matrix(part["query"]) @ v.T
            for query, row in zip(part["query_id"], scores, strict=True):
                row[ids == query] = -np.inf
                bar = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                # All that reach the bar, by score and then by id: ids are in order already.
                at = np.flatnonzero((row >= bar) & (row > -np.inf))
                at = at[np.argsort(-row[at], kind="stable")[:k]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at].astype(np.int64)}))
        return pd.concat(found)

    return best


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other vectors of largest inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition on
    its rows. Vectors are compared as whole numbers, floor(64 * x) of each
    part. Equal scores rank by vec_id. Rows with a null id, and vectors that
    are null, empty or hold a null or non-finite part, take no part; nor do
    vectors of another dimension than the most frequent one. Rows that share a
    vec_id are candidates each, but not for one another.
    """
    whole = F.pandas_udf(_whole, "vector binary, top double")
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", whole("embedding").alias("w"), F.expr(is_query).alias("asks"))
    rows = staged(rows.select("vec_id", "w.*", "asks").where("vector IS NOT NULL"), "vectors")
    sizes = rows.groupBy(F.length("vector").alias("size")).agg(F.count("*").alias("n"), F.max("top").alias("top"))
    size, _, top = sizes.orderBy(F.desc("n"), "size").first() or (8, 0, 0.0)
    kind, block = "<i2" if top < 2**15 else "<f8", max(BLOCK_VALUES * 8 // size, 1)
    rows = rows.where(F.length("vector") == size)
    chosen = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.stack([np.frombuffer(r["vector"]) for r in chosen]) if chosen else np.zeros((1, 1))
    placed = rows.withColumn("p", _placed(pivots, kind)("vector"))
    placed = staged(placed.select("vec_id", "asks", "p.*"), "cells")
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.count_if("asks").alias("asking"), F.max(F.when(F.col("asks"), F.col("away"))).alias("reach"))
    cells = pd.DataFrame([r.asDict() for r in summary.collect()], columns=["cell", "n", "radius", "asking", "reach"])
    asking = cells[cells["asking"] > 0]
    queries = pd.DataFrame({"cell": asking["cell"], "radius": asking["reach"]})
    pairs = needed_cells(pivots, queries, cells, k)
    spark = vectors.sparkSession
    blocks = {int(r.cell): (-(-int(r.asking) // block), -(-int(r.n) // block)) for r in cells.itertuples()}
    plan = spark.createDataFrame(
        [(a, b, blocks[a][0], blocks[b][1]) for a, b in pairs], "asking_cell int, cell int, asking_blocks int, blocks int"
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    key = ["asking_cell", "cell", "asking_block", "block"]
    asked = placed.where("asks").withColumnRenamed("cell", "asking_cell").join(F.broadcast(plan), "asking_cell")
    asked = asked.withColumn("asking_block", own("asking_blocks")).withColumn("block", every("blocks"))
    asked = asked.select(*key, F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    given = placed.join(F.broadcast(plan), "cell").withColumn("block", own("blocks"))
    given = given.withColumn("asking_block", every("asking_blocks")).select(*key, "vec_id", "vector")
    given = staged(given, "given")
    found = asked.groupBy(*key).cogroup(given.groupBy(*key)).applyInPandas(_best(k, kind), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
