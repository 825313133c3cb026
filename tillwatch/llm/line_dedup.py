"""Remove lines that many documents repeat, by probing a sharded minimal perfect hash.

A line counts by its key: blanks stripped at both ends, A-Z in lower case. Keys
of at least ``min_chars`` code points that at least ``min_docs`` documents hold
are boilerplate. Their lines go from every document but the one with the
largest id.

Distinct keys are reduced to two 64-bit hashes. The frequent ones are split
into shards; each shard has a minimal perfect hash that maps a key to its slot
in compact arrays of fingerprints, document counts and keepers. Documents are
dealt into blocks. A block probes each shard once per distinct line, so a line
in every document costs one probe a block, and gets back only its own hits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tillwatch.llm.text import lower_ascii, mix, shuffle_partitions, stored

BLANKS = " \t\n\x0b\f\r"
BLOCKS_PER_PARTITION = 4


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys.

    Each level is a bit array; a key that is alone on its bit is placed there,
    the others go on to the next level. A key's slot is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            at = self._position(keys, len(self.levels), 2 * len(keys) + 1)
            load = np.bincount(at, minlength=2 * len(keys) + 1)
            bits = load == 1
            self.levels.append((bits, placed - 1 + np.cumsum(bits)))
            placed += int(bits.sum())
            keys = keys[load[at] > 1]

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; any slot or -1 for a key that was not indexed."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, rank) in enumerate(self.levels):
            at = self._position(keys[open_], level, len(bits))
            found = bits[at]
            out[open_[found]] = rank[at[found]]
            open_ = open_[~found]
        return out


class LineIndex:
    """The arrays of one shard, addressed by a perfect hash: fingerprint, document count and keeper."""

    def __init__(self, key: np.ndarray, fingerprint: np.ndarray, docs: np.ndarray, keeper: np.ndarray):
        self.salt = np.uint64(0)
        while len(np.unique(key + self.salt * fingerprint)) < len(key):  # two lines with one key
            self.salt += np.uint64(1)
        self.hash = PerfectHash(key + self.salt * fingerprint)
        slot = self.hash.slots(key + self.salt * fingerprint)
        self.fingerprint, self.docs, self.keeper = (np.empty_like(x) for x in (fingerprint, docs, keeper))
        self.fingerprint[slot], self.docs[slot], self.keeper[slot] = fingerprint, docs, keeper

    def probe(self, key: np.ndarray, fingerprint: np.ndarray, min_docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Which lines at least ``min_docs`` documents hold, and the keeper of each of those."""
        slot = self.hash.slots(key + self.salt * fingerprint)
        hit = slot >= 0
        hit[hit] = (self.fingerprint[slot[hit]] == fingerprint[hit]) & (self.docs[slot[hit]] >= min_docs)
        return hit, self.keeper[slot[hit]]


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Per line, two hashes of its key, both null where the key is short."""
    keys = F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    long = lambda key, seed: F.when(F.length(key) >= min_chars, F.xxhash64(F.lit(seed), key))
    return F.transform(keys, lambda key: F.struct(long(key, 1).alias("key"), long(key, 2).alias("mark")))


def _u64(column) -> np.ndarray:
    return np.asarray(column, dtype=np.int64).view(np.uint64)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents with repeated lines removed, all other columns unchanged, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before the removal. A null or empty text is
    one empty line and comes back empty. Rows that share an id count as
    separate documents and all keep the lines that their id keeps. Rows without
    an id count too, but keep a repeated line only if no row with an id has it.
    Columns already named like the two counts are replaced.
    """
    spark = docs.sparkSession
    partitions = shuffle_partitions(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = docs.drop("n_lines", "n_dropped").withColumn(text_col, text)
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(BLOCKS_PER_PARTITION * partitions)).cast("int")
    held = rest.select(block.alias("block"), F.col(id_col).cast("long").alias("doc"), F.explode(F.array_distinct(
        _line_hashes(F.col(text_col), min_chars))).alias("line")).where("line.key is not null")
    by_block = stored(held.groupBy("block", "line.key", "line.mark").agg(
        F.count("*").alias("docs"), F.max("doc").alias("keeper")), "line-dedup")
    shard = F.pmod("key", F.lit(BLOCKS_PER_PARTITION * partitions)).cast("int").alias("shard")
    frequent = (by_block.groupBy("key", "mark").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
                .where(F.col("docs") >= min_docs)
                .select(shard, F.col("key").alias("line"), F.col("mark").alias("line_mark"), "docs",
                        F.coalesce("keeper", F.lit(-2 ** 63)).alias("keeper")))

    def probe(probes: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or lines.empty:
            return pd.DataFrame({"block": [], "key": [], "mark": [], "keeper": []})
        index = LineIndex(_u64(lines["line"]), _u64(lines["line_mark"]), lines["docs"].to_numpy(), lines["keeper"].to_numpy())
        hit, keeper = index.probe(_u64(probes["key"]), _u64(probes["mark"]), min_docs)
        return probes.loc[hit, ["block", "key", "mark"]].assign(keeper=keeper)

    hits = (by_block.select(shard, "block", "key", "mark").groupBy("shard").cogroup(frequent.groupBy("shard"))
            .applyInPandas(probe, "block int, key long, mark long, keeper long"))

    names = rest.columns
    schema = T.StructType([*rest.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def clean(block: pa.Table, hits: pa.Table) -> pa.Table:
        keepers = {(k, m): d for k, m, d in zip(*(hits[c].to_pylist() for c in ("key", "mark", "keeper")))}
        texts, total, dropped = [], [], []
        ids = pc.cast(block[id_col], pa.int64()).to_pylist()
        lines = block["__lines"].combine_chunks()
        each = list(zip(*(pc.struct_field(lines.flatten(), name).to_pylist() for name in ("key", "mark"))))
        ends = np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False)).tolist()
        for doc, content, start, end in zip(ids, block[text_col].to_pylist(), [0, *ends], ends):
            doc = -2 ** 63 if doc is None else doc
            gone = {i for i, line in enumerate(each[start:end]) if keepers.get(line, doc) != doc} if keepers else ()
            if gone:
                content = "\n".join(line for i, line in enumerate(content.split("\n")) if i not in gone)
            texts.append(content)
            total.append(end - start)
            dropped.append(len(gone))
        out = {name: block[name] for name in names} | {text_col: pa.array(texts, pa.string())}
        return pa.table(out | {"n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    blocks = rest.select("*", block.alias("__block"), _line_hashes(F.col(text_col), min_chars).alias("__lines"))
    return (blocks.groupBy("__block").cogroup(hits.withColumnRenamed("block", "__block").groupBy("__block"))
            .applyInArrow(clean, schema))
