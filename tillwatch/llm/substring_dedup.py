"""Remove passages that an earlier document already has, with word windows partitioned by prefix.

Every word with enough words after it starts a window. Windows are dealt into
groups by their first word; where that makes too large a group, by their first
two, four, eight or all words. Each group is small enough for one task, which
sorts its windows by their label, a 64-bit hash of all their words. Equal labels
are a repeated passage; all its windows but those of its smallest document are
sent back, and where they overlap, the whole stretch is removed.

A passage in very many documents does not crowd its group: each batch of
documents sends a window once, for its smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tillwatch.llm.text import batches, hashed_words, sequence_hashes, shuffle_partitions

BATCH, GROUPS_PER_PARTITION = 2_000, 2
LAST = 2 ** 63 - 1


def prefix_lengths(window: int) -> list[int]:
    return [length for length in (1, 2, 4, 8) if length < window] + [window]


def _planes(values: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their steps, all first bytes first, which compresses well."""
    return np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def _joined(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The labels and documents of packed rows."""
    return (np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in frame["labels"])]),
            np.concatenate([np.empty(0, np.int64), *map(_numbers, frame["docs"])]))


def windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, words per text, and per window its first word's place and its label."""
    words, counts = hashed_words(texts)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + window <= ends)
    return words, counts, starts, sequence_hashes(words, window)[starts]


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed`` and the text that is left, its words joined by single blanks.

    A word is removed if it lies in a run of ``window`` words that also starts
    in a document with a smaller id. Words are separated by ASCII blanks and
    compared as they are. Null texts have no words. Rows that share an id keep
    what they share; rows without an id come last.
    """
    spark = docs.sparkSession
    groups = GROUPS_PER_PARTITION * shuffle_partitions(spark)
    lengths = prefix_lengths(window)
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"),
                         F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def common(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Prefixes that fill more than a quarter of an even group in a batch."""
        for frame in batches(frames, BATCH):
            words, _, starts, _ = windows(frame["text"].tolist(), window)
            for length in lengths[:-1]:
                prefix, n = np.unique(sequence_hashes(words, length)[starts], return_counts=True)
                often = n >= max(8, len(starts) / (4 * groups))
                yield pd.DataFrame({"length": length, "prefix": prefix[often].view(np.int64), "n": n[often], "total": len(starts)})
                starts = starts[np.isin(sequence_hashes(words, length)[starts], prefix[often])]

    found = source.mapInPandas(common, "length int, prefix long, n long, total long").groupBy("length", "prefix").agg(F.sum("n").alias("n"))
    # The shares of the prefixes of one length add up to 1 at most, which bounds their number.
    total = found.groupBy("length").agg(F.sum("n").alias("all"))
    long = {length: np.empty(0, np.uint64) for length in lengths}
    kept = found.join(total, "length").where(F.col("n") * 16 * groups >= F.col("all")).select("length", "prefix").toPandas()
    for length, part in kept.groupby("length"):
        long[length] = part["prefix"].to_numpy(np.int64).view(np.uint64)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each window of a batch once, with its smallest document, packed by group; later documents go straight back."""
        for frame in batches(frames, BATCH):
            frame = frame.sort_values("doc", kind="stable")
            words, counts, starts, label = windows(frame["text"].tolist(), window)
            doc = np.repeat(frame["doc"].to_numpy(np.int64), counts)[starts]
            order = np.argsort(label, kind="stable")
            fresh = np.concatenate([[True], label[order][1:] != label[order][:-1]])[:len(order)]
            first = np.sort(order[fresh])
            later = order[doc[order] != doc[order[fresh]][np.cumsum(fresh) - 1]]
            prefix = sequence_hashes(words, 1)[starts[first]]
            for length, longer in zip(lengths, lengths[1:]):
                if len(long[length]):
                    split = np.isin(sequence_hashes(words, length)[starts[first]], long[length]) & (prefix == sequence_hashes(words, length)[starts[first]])
                    prefix[split] = sequence_hashes(words, longer)[starts[first][split]]
            group = (prefix % np.uint64(groups)).astype(np.int64)
            for rows, to, known in ((first, group, False), (later, doc[later] % groups, True)):
                by = np.argsort(to, kind="stable")
                rows, to = rows[by], to[by]
                cuts = np.flatnonzero(np.diff(to, prepend=-1))
                yield pd.DataFrame([(int(to[a]), known, label[part].tobytes(), _planes(doc[part]))
                                    for a, b in zip(cuts, [*cuts[1:], len(to)]) for part in [np.sort(rows[a:b])]],
                                   columns=["grp", "known", "labels", "docs"])

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        """The windows of one group that a smaller document has, packed by the block of their document."""
        known, new = frame[frame["known"]], frame[~frame["known"]]
        labels, docs = _joined(new)
        order = np.lexsort((docs, labels))
        labels, docs = labels[order], docs[order]
        passage = np.cumsum(np.concatenate([[True], labels[1:] != labels[:-1]])[:len(labels)]) - 1
        smallest = docs[np.flatnonzero(np.diff(passage, prepend=-1))]
        again = docs != smallest[passage] if len(passage) else np.empty(0, bool)
        labels, docs = (np.concatenate(pair) for pair in zip((labels[again], docs[again]), _joined(known)))
        block = docs % groups
        order = np.lexsort((docs, block))
        cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
        return pd.DataFrame([(int(block[part[0]]), labels[part].tobytes(), _planes(docs[part]))
                             for a, b in zip(cuts, [*cuts[1:], len(order)]) for part in [order[a:b]]], columns=["block", "labels", "docs"])

    repeats = source.mapInPandas(deal, "grp int, known boolean, labels binary, docs binary").groupBy("grp").applyInPandas(
        repeated, "block int, labels binary, docs binary")

    def clean(texts: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        gone: dict[int, list[np.ndarray]] = {}
        for labels, docs in zip(repeats["labels"], repeats["docs"]):
            docs = _numbers(docs)
            cuts = np.flatnonzero(np.diff(docs)) + 1
            for doc, part in zip(docs[np.concatenate([[0], cuts])].tolist(), np.split(np.frombuffer(labels, np.uint64), cuts)):
                gone.setdefault(doc, []).append(part)
        out = []
        for doc, text in zip(texts["doc"].tolist(), texts["text"]):
            words = text.split()
            removed = 0
            if doc in gone:
                _, _, starts, label = windows([text], window)
                starts = starts[np.isin(label, np.concatenate(gone[doc]))]
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                stay = np.cumsum(edges)[:len(words)] == 0
                removed = int((~stay).sum())
                words = [word for word, s in zip(words, stay.tolist()) if s]
            out.append((doc, len(words) + removed, removed, b" ".join(words)))
        return pd.DataFrame(out, columns=["doc", "n_words", "n_removed", "text"])

    cleaned = source.withColumn("block", F.pmod("doc", F.lit(groups)).cast("int")).groupBy("block").cogroup(
        repeats.groupBy("block")).applyInPandas(clean, "doc long, n_words long, n_removed long, text binary")
    return cleaned.select(F.when(F.col("doc") != LAST, F.col("doc")).alias(id_col), "n_words", "n_removed",
                          F.col("text").cast("string").alias(text_col))
