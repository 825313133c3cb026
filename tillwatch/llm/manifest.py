"""A manifest of a dataset: one Merkle tree per source and one over the sources, with a proof for every document.

A document's leaf is a digest of its fields. A source's leaves stand in the
order of their ids. Their places are not found by sorting: bitmaps hold the ids
of a source, and an id's place is the number of bits before it, read from
running bit counts and the bits of its own bitmap. Three nodes in a row make one
of the next level. Nodes are put into the slots of arrays by their places, and
an array is reduced by several levels at once.

A proof lists, level by level, the digests beside a document's own, which is
written as ``*``: ``fold`` leads from a leaf and its proof to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwatch.llm.text import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BITS = 15
#: Levels that one array is reduced by; it holds up to 3 ** ARRAY_LEVELS nodes.
ARRAY_LEVELS = 7
JOB = "manifest"


def leaf(*fields: Column | str) -> Column:
    """The digest of a document: each field as its length in bytes and its text, or ``-`` if it is null."""
    texts = (F.col(field).cast("string") if isinstance(field, str) else field.cast("string") for field in fields)
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text)) for text in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof."""
    return F.aggregate(F.split(proof, " "), leaf, lambda node, run: F.when(run == "", node).otherwise(
        F.sha2(F.replace(run, F.lit("*"), node), 256)))


def siblings(proof: Column) -> Column:
    """The digests of a proof, joined without the marks of the document's own place."""
    return F.translate(proof, "* ", "")


def _before(counts: DataFrame, levels: int = 2) -> DataFrame:
    """``counts`` (``tree, bucket, n``) with ``before``: the sum of ``n`` over lower buckets of the tree.

    Sums run within 2^16 neighbouring buckets, then over such neighbourhoods, so no large tree is summed in one task.
    """
    keys = ["tree", "high"] if levels else ["tree"]
    lower = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    near = counts.withColumn("high", F.shiftright("bucket", 16)).withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    if levels:
        upper = _before(near.groupBy("tree", F.col("high").alias("bucket")).agg(F.sum("n").alias("n")), levels - 1)
        near = near.join(upper.select("tree", F.col("bucket").alias("high"), F.col("before").alias("far")), ["tree", "high"])
        near = near.withColumn("before", F.col("before") + F.col("far")).drop("far")
    return near.drop("high")


def _places(leaves: DataFrame) -> DataFrame:
    """The leaves with their ``place`` in their tree and its ``size``, by the rank of their ids in bitmaps."""
    without_id = F.lit(-(1 << 62))  # below the bucket of any id
    keyed = leaves.withColumn("bucket", F.coalesce(F.shiftright("doc", BITS), without_id))
    bit = F.col("doc").bitwiseAND(F.lit((1 << BITS) - 1))
    maps = keyed.groupBy("tree", "bucket").agg(F.bitmap_construct_agg(bit).alias("ids"), F.count("*").alias("n"))
    sizes = maps.groupBy("tree").agg(F.sum("n").alias("size"))
    ranked = keyed.join(_before(maps.select("tree", "bucket", "n")).join(sizes, "tree").join(
        maps.select("tree", "bucket", "ids"), ["tree", "bucket"]), ["tree", "bucket"])
    byte = (bit / 8).cast("int")
    own = F.conv(F.hex(F.substring("ids", byte + 1, F.lit(1))), 16, 10).cast("int")
    rank = F.bitmap_count(F.substring("ids", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(F.expr("shiftleft(1, cast(doc & 7 as int))") - 1))
    once = F.bitmap_count("ids") == F.col("n")
    # Where an id occurs twice or is missing, its bucket is ranked by id and leaf.
    tied = F.row_number().over(Window.partitionBy("tree", "bucket").orderBy("doc", "hash", "received")) - 1
    return ranked.where(once).withColumn("place", F.col("before") + rank).unionByName(
        ranked.where(~once).withColumn("place", F.col("before") + tied)).drop("bucket", "ids", "n", "before")


def _reduced(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """All levels over the nodes of an array, the lowest first: up to the top of a tree that fits in, else a fixed number."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= 3 ** depth else len(levels) <= depth:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 3]).encode()).hexdigest() for i in range(0, len(below), 3)])
    return levels


def _climb(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes (``tree, place, size, hash``), and those on top of their arrays, until every tree has one."""
    slots = 3 ** depth

    def top(array: pd.DataFrame) -> pd.DataFrame:
        size, place = int(array["size"].iloc[0]), int(array["place"].iloc[0])
        nodes = array.sort_values("place")["hash"].tolist()
        return pd.DataFrame({"tree": array["tree"].iloc[:1], "place": place // slots, "size": -(-size // slots), "hash": _reduced(nodes, size, depth)[-1]})

    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = levels[-1].select("tree", "place", "size", "hash")
        levels.append(stored(below.groupBy("tree", F.floor(F.col("place") / slots)).applyInPandas(
            top, "tree string, place long, size long, hash string"), JOB))
        largest = -(-largest // slots)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame, columns: str, depth: int) -> DataFrame:
    """``columns`` of the lowest nodes with their ``proof``, from the proof and the ``subroot`` at the top of each tree."""
    slots, names = 3 ** depth, [field.split()[0] for field in columns.split(", ")]

    def down(array: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        wanted = [*(names if array.shape[1] > 4 else ["tree", "place"]), "proof", "subroot"]
        if array.empty:  # the top of no tree at all
            return pd.DataFrame(columns=wanted)
        array = array.sort_values("place")
        proofs = above["proof"].tolist()
        for level in reversed(_reduced(array["hash"].tolist(), int(array["size"].iloc[0]), depth)[:-1]):
            ahead = [f" {proof}" if proof else "" for proof in proofs]
            proofs = ["".join([*level[i - i % 3:i], "*", *level[i + 1:i - i % 3 + 3]]) + ahead[i // 3] for i in range(len(level))]
        return array.assign(proof=proofs, subroot=above["subroot"].iloc[0])[wanted]

    for level in reversed(levels[:-1] or levels):
        lowest = level is levels[0]
        nodes = level if lowest else level.select("tree", "place", "size", "hash")
        above = nodes.groupBy("tree", F.floor(F.col("place") / slots)).cogroup(above.groupBy("tree", "place")).applyInPandas(
            down, f"{columns if lowest else 'tree string, place long'}, proof string, subroot string")
    return above


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
             received: Column | None = None, depth: int = ARRAY_LEVELS) -> DataFrame:
    """Per row: ``doc_id, source, leaf, subroot, root, proof``.

    Sources are ordered by their bytes, rows without a source first; a source's
    leaves by id, rows without an id first. Every row is a leaf: rows that share
    an id stand next to each other, ordered by leaf. An empty table gives an
    empty manifest. ``received`` is a digest to hold against the manifest, such
    as the ``leaf`` of a copy; it is returned as a column of that name.
    ``depth`` is how many levels one array is reduced by.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("doc"), leaf(*fields).alias("hash"),
                                (F.lit(None) if received is None else received).cast("string").alias("received")), JOB)
    trees = _climb(stored(_places(leaves), JOB), depth)
    tops = stored(trees[-1].select(F.col("tree").alias("name"), "hash").repartitionByRange("name").sortWithinPartitions("name")
                  .select("name", "hash", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), JOB)
    counts = tops.groupBy("part").agg(F.count("*").alias("n"))  # one row per partition
    earlier = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("size"))
    top_tree = _climb(stored(tops.join(earlier, "part").select(
        F.lit("").alias("tree"), (F.col("before") + F.col("number") - F.shiftleft(F.col("part").cast("long"), 33)).alias("place"), "size", "hash", "name"), JOB), depth)
    root = top_tree[-1].select("hash").first()
    root = root["hash"] if root else None
    start = docs.sparkSession.createDataFrame([("", 0, "", "")], "tree string, place long, proof string, subroot string")
    proofs = _descend(top_tree, start, "name string, hash string", depth).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("hash").alias("subroot"))
    placed = _descend(trees, stored(proofs, JOB), "tree string, doc long, hash string, received string", depth)
    return placed.select(F.col("doc").alias("doc_id"), F.expr("nullif(tree, '')").substr(2, 1 << 30).alias("source"), F.col("hash").alias("leaf"), "subroot",
                         F.lit(root).alias("root"), "proof", *(["received"] if received is not None else []))
