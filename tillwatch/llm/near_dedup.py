"""Group near-duplicate documents by the overlap of their word shingles.

A document's set holds its distinct runs of ``words`` words. Equal sets are
merged first, so a text copied thousands of times is handled once. The rest get
SuperMinHash signatures: every element ranks the registers by its own random
permutation, which makes registers of one signature depend on each other and
lowers the variance; elements stop early once no register can fall further.
Bands of registers propose pairs, full sets confirm them, and union-find joins
the links into groups.

A band bucket may hold thousands of documents, so its pairs are never listed.
Every document is first tried against one document that shares most buckets
with it, then, if they are still apart, against the first document of each of
its buckets, which joins nearly all of a group. Only buckets that still hold
several groups are searched further, in tiles of bounded size, and only across
groups, where sizes and sketches of the sets sort out most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tillwatch.llm.components import connected_components
from tillwatch.llm.text import batches, hashed_words, mix, sequence_hashes, shuffle_partitions, stored

REGISTERS = 128
#: Two documents at a similarity of 0.8 share no band of 4 registers with a chance of 5 in 10^8.
BAND = 4
#: Sketches of two sets at the least similarity fall this many standard deviations short with a chance of 10^-5.
DEVIATIONS = 4.25
SKETCH_BITS = 9
PIECE, TILE, BATCH = 1 << 16, 1_000, 500


def shingles(texts: Sequence[bytes], words: int) -> list[np.ndarray]:
    """Per text, sorted distinct hashes of its runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes, counts = hashed_words(texts, lower=True)
    runs = (sequence_hashes(h, min(words, len(h))) if len(h) else h for h in np.split(hashes, np.cumsum(counts)[:-1]))
    return [np.unique(run) for run in runs]


def super_min_hash(elements: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """One row of registers per document, from the elements of all documents and the document of each."""
    registers = np.full(docs * REGISTERS, np.uint64(2 ** 64 - 1))
    table = registers.reshape(docs, REGISTERS)
    for start in range(0, len(elements), PIECE):
        element, doc = elements[start:start + PIECE], owner[start:start + PIECE].astype(np.int64)
        order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(element), 1))
        for rank in range(REGISTERS):
            draw = mix(element + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            row = np.arange(len(element))
            pick = rank + (((draw >> np.uint64(32)) * np.uint64(REGISTERS - rank)) >> np.uint64(32)).astype(np.int64)
            slot = order[row, pick]
            order[row, pick] = order[:, rank]
            value = np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF))
            np.minimum.at(registers, doc * REGISTERS + slot, value)
            first = doc[0]
            settled = table[first:doc[-1] + 1].max(axis=1) < np.uint64((rank + 1) << 32)
            going = ~settled[doc - first]
            if not going.any():
                break
            if going.sum() < 0.7 * len(going):
                element, doc, order = element[going], doc[going], order[going]
    return table


def sketch(elements: np.ndarray) -> bytes:
    """A byte for every bin of a set's sorted hashes: part of the bin's smallest hash, or 0 if the bin is empty."""
    bins = (elements >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(bins, prepend=-1))
    out = np.zeros(1 << SKETCH_BITS, np.uint8)
    out[bins[smallest]] = elements[smallest] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def _signatures(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, BATCH):
            sets = shingles(frame["text"].tolist(), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            table = super_min_hash(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
            spread = mix(table)
            factors = mix(np.arange(1, BAND + 1, dtype=np.uint64))
            bands = (spread.reshape(len(sets), -1, BAND) * factors).sum(axis=2, dtype=np.uint64)
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            yield pd.DataFrame({
                "doc": frame["doc"], "n_shingles": sizes,
                "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_b": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "bands": list(bands), "sketch": [sketch(s) for s in sets]})
    return run


def _sets(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, BATCH):
            yield pd.DataFrame({"doc": frame["doc"], "shingles": [s.tobytes() for s in shingles(frame["text"].tolist(), words)]})
    return run


def _confirm(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            linked = []
            for a, b in zip(frame["set_a"], frame["set_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield frame.loc[linked, ["a", "b"]]
    return run


def _across(percent: int):
    """Pairs of a tile that lie in different groups and may be alike enough by their sizes and sketches.

    One side of such a pair is outside the tile's largest group, so only those documents are compared with all.
    A pair that shares several bands is returned by the first of them alone.
    """
    least = percent / 100

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("doc")
        ids, groups, sizes = (tile[name].to_numpy() for name in ("doc", "grp", "n_shingles"))
        sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(len(tile), -1)
        filled = np.packbits(sketches != 0, axis=1)
        bands, band = np.stack(tile["bands"].to_list()), tile["band"].iloc[0]
        names, members = np.unique(groups, return_counts=True)
        found = []
        for i in np.flatnonzero(groups != names[members.argmax()]):
            rows = np.flatnonzero((groups != groups[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            rows = rows[bands[i][(bands[rows] == bands[i]).argmax(axis=1)] == band]
            same = np.bitwise_count(np.packbits(sketches[rows] == sketches[i], axis=1) & filled[i]).sum(axis=1)
            # The bins are a sample, without repetition, of all elements that either set would have at the least similarity.
            drawn = np.bitwise_count(filled[rows] | filled[i]).sum(axis=1)
            left_out = np.maximum(1 - drawn * (1 + least) / (sizes[rows] + sizes[i]), 0)
            slack = DEVIATIONS * np.sqrt(least * (1 - least) * left_out * drawn) + 1
            found += [(min(ids[i], x), max(ids[i], x)) for x in ids[rows[same >= least * drawn - slack]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are separated by ASCII blanks, A-Z count as lower case. Two documents
    are linked if the shingles they share are at least ``percent`` per cent of
    those that either has. ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks that document. Documents without words are linked
    with nothing. Rows that share an id are one document in several rows. Rows
    without an id are never linked: they are kept and have no component.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = stored(source.mapInPandas(_signatures(words), "doc long, n_shingles long, set_a long, set_b long, "
                                     "bands array<long>, sketch binary"), "near-dedup")
    full = rows.where("n_shingles > 0 and doc is not null")
    same = ["set_a", "set_b"]
    first = stored(full.groupBy(same).agg(F.min("doc").alias("first"), F.count("*").alias("n")), "near-dedup")
    # Texts copied so often that they would fill a quarter of an even partition; shares add up to 1, which bounds their number.
    often = F.col("n") * 4 * shuffle_partitions(docs.sparkSession) >= full.count()
    common = F.broadcast(first.where(often).drop("n"))
    sets_of = full.select("doc", *same)
    copies = stored(sets_of.join(common, same).union(
        sets_of.join(common, same, "left_anti").join(first.where(~often).drop("n"), same)).select("doc", "first").distinct(), "near-dedup")
    texts = copies.select(F.col("first").alias("doc")).distinct()

    banded = full.select("doc", F.explode("bands").alias("band")).join(texts, "doc", "left_semi")
    crowded = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")).where("pivot != last")
    members = stored(banded.join(crowded.select("band", "pivot"), "band").distinct(), "near-dedup")
    sets = stored(source.join(members.select("doc").distinct(), "doc", "left_semi")
                  .mapInPandas(_sets(words), "doc long, shingles binary"), "near-dedup")

    def links(pairs: DataFrame) -> DataFrame:
        side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_confirm(percent), "a long, b long")

    shared = members.where("doc != pivot").groupBy("doc", "pivot").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("doc").agg(F.max_by("pivot", F.struct("n", -F.col("pivot"))).alias("b"))
    found = stored(links(nearest.select(F.col("doc").alias("a"), "b")), "near-dedup")

    def grouped(links: DataFrame) -> DataFrame:
        """The members with their group so far and that of their band's pivot."""
        groups = stored(connected_components(links), "near-dedup")
        group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_grp"))
        return members.join(group("doc"), "doc", "left").join(group("pivot"), "pivot", "left").select(
            "band", "doc", "pivot", F.coalesce("doc_grp", "doc").alias("grp"), F.coalesce("pivot_grp", "pivot").alias("pivot_grp"))

    apart = grouped(found).where("grp != pivot_grp").select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct()
    found = stored(found.union(links(apart)), "near-dedup")
    placed = grouped(found).select("band", "doc", "grp")
    mixed = placed.groupBy("band").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("n")).where("low != high")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int")
    spread = (placed.join(mixed.select("band", tiles.alias("tiles")), "band").withColumn("own", own)
              .join(full.select("doc", "n_shingles", "sketch", "bands").dropDuplicates(["doc"]), "doc"))
    cells = spread.select("band", "doc", "grp", "n_shingles", "sketch", "bands", F.explode(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.struct(F.col("own").alias("x"), j.alias("y"))),
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda i: F.struct(i.alias("x"), F.col("own").alias("y"))))).alias("cell"))
    rest = (cells.where("cell.x <= cell.y").select("band", "doc", "grp", "n_shingles", "sketch", "bands", "cell.*")
            .repartition(shuffle_partitions(docs.sparkSession), "band", "x", "y")
            .groupBy("band", "x", "y").applyInPandas(_across(percent), "a long, b long").distinct())
    groups = connected_components(found.union(links(rest)))

    placed = copies.join(groups.select(F.col("node").alias("first"), "component"), "first", "left").groupBy("doc").agg(
        F.min(F.coalesce("component", "first")).alias("component"))
    return rows.select("doc", "n_shingles").join(placed, "doc", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id"),
        F.coalesce(F.col("doc") == F.coalesce("component", "doc"), F.lit(True)).alias("kept"))
