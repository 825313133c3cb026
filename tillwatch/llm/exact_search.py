"""Exact search for the vectors with the highest inner products.

Queries and candidates are cut into tiles of bounded size. Every pair of a query
tile and a candidate tile is one matrix product; of each query only the best few
of a tile are kept. These short lists are merged in a tree, a few at a time,
until each query has one list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

TILE, STRIP, FANOUT = 4_096, 256, 16


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    """One tile: ids and vectors, by ascending id."""
    frame = frame.sort_values("id", kind="stable")
    matrix = np.stack(frame["vector"].to_list()).astype(np.float64)
    return pd.DataFrame({"length": frame["length"].iloc[:1], "tile": frame["tile"].iloc[:1],
                         "ids": [frame["id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()]})


def _products(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond a 64-bit integer are held at its limits."""
    if not others.shape[1]:
        return np.zeros((len(queries), len(others)), np.int64)
    if np.abs(queries).max() * np.abs(others).max() * others.shape[1] < 2 ** 50:
        return (queries @ others.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object)
    return np.clip(whole(queries).dot(whole(others).T), 1 - 2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _best(k: int):
    def run(key: tuple, queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(others):
            ids, own = (np.frombuffer(x["ids"].iloc[0], np.int64) for x in (others, queries))
            a, b = (np.frombuffer(x["matrix"].iloc[0]).reshape(len(n), -1) for x, n in ((queries, own), (others, ids)))
            for start in range(0, len(own), STRIP):
                scores = _products(a[start:start + STRIP], b)
                for query, row in zip(own[start:start + STRIP].tolist(), scores):
                    free = np.flatnonzero(ids != query)
                    if len(free) > k:  # all that reach the k-th highest score, then ties by id
                        free = free[row[free] >= np.partition(row[free], len(free) - k)[len(free) - k]]
                    free = free[np.argsort(-row[free], kind="stable")[:k]]
                    rows.append((query, key[1], [{"below": -s, "id": i} for s, i in zip(row[free].tolist(), ids[free].tolist())]))
        return pd.DataFrame(rows, columns=["query", "node", "best"])
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: float = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: per query the ``k`` other rows with the highest inner products.

    Components x count as floor(scale * x), so scores are integers; ties go to
    the smaller id. Rows without an id and vectors that are null or hold a null,
    NaN or infinity take no part. Vectors of different lengths are not compared.
    Rows that share an id are never matched with each other; such a query is
    answered once, by its best matches over all its rows.
    """
    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    good = good.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    good = good.withColumn("length", F.size("vector"))
    total, asked = good.agg(F.count("*"), F.count_if("asked")).first()
    tiles, blocks = -(-total // TILE) or 1, -(-asked // TILE) or 1
    packed = lambda rows, n: rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).select(
        "id", "vector", "length", "tile").groupBy("length", "tile").applyInPandas(_pack, "length int, tile int, ids binary, matrix binary")
    others = packed(good, tiles).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = packed(good.where("asked"), blocks).withColumnRenamed("tile", "block").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    key = ["length", "tile", "block"]
    lists = queries.groupBy(*key).cogroup(others.groupBy(*key)).applyInPandas(
        _best(k), "query long, node int, best array<struct<below: long, id: long>>")
    while True:
        tiles = -(-tiles // FANOUT)
        lists = lists.groupBy("query", F.floor(F.col("node") / FANOUT).alias("node")).agg(
            F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k).alias("best"))
        if tiles == 1:
            break
    return lists.select(F.col("query").alias("query_id"), F.posexplode("best").alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("match.id").alias("vec_id"), (-F.col("match.below")).alias("score"))
