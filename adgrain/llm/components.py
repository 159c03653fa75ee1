"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.sources.shared import new_folder, remove_folder

#: Links that a task holds before it drops those that others imply.
WAITING = 2_000_000


def forest(ones: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, roots): links that join the same nodes, each node hanging on the smallest of its group."""
    nodes, place = np.unique(np.concatenate([ones, others]), return_inverse=True)
    one, other = place[: len(ones)], place[len(ones) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, root[one], least)
        np.minimum.at(new, root[other], least)
        new = new[new]
        if (new == root).all():
            hung = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[hung], nodes[root[hung]]
        root = new


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append((batch["node"].to_numpy(), batch["other"].to_numpy()))
        size += len(batch)
        if size >= WAITING:
            waiting, size = [forest(*map(np.concatenate, zip(*waiting, strict=True)))], 0
    if waiting:
        yield pd.DataFrame(dict(zip(("node", "other"), forest(*map(np.concatenate, zip(*waiting, strict=True))), strict=True)))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other); the component is its smallest node.

    Each task first drops the links that its others imply. Each step then
    hangs the larger neighbours of every node on its smallest neighbour, then
    the smaller ones, until only stars are left. Links are kept as written
    tables between steps, so a lost executor costs one step at most; tables
    that later ones replace are removed. Links from a node to itself and nulls
    are ignored. Nodes are whole numbers.
    """
    spark, folder, steps = links.sparkSession, new_folder(links.sparkSession, "components"), []

    def written(df: DataFrame) -> DataFrame:
        steps.append(f"{folder}/{len(steps)}")
        df.write.parquet(steps[-1])
        return spark.read.schema(df.schema).parquet(steps[-1])

    pairs = links.where("node != other").select(F.col("node").cast("long"), F.col("other").cast("long"))
    links = written(pairs.mapInPandas(_forests, "node long, other long").distinct())
    before, removed = None, 0
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = written(larger.distinct())
        least = written(links.groupBy("node").agg(F.min("other").alias("least")))
        smaller = links.join(least, "node").where("other != least")
        hung = smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = written(hung.unionByName(least.select("node", F.col("least").alias("other"))).distinct())
        for path in steps[removed:-1]:
            remove_folder(spark, path)
        removed = len(steps) - 1
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
