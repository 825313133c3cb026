"""Pack token sequences into rows of fixed capacity with as little slack as possible.

Texts become token ids, and only those longer than the capacity are cut. The
packing is planned on the number of pieces of each length, at most one number
per possible length however many texts there are: for every new row the longest
piece left is laid first, then a subset-sum over the lengths left, kept as the
bits of one number, finds the fullest combination. The combination is taken as
often as the counts allow. Pieces then find their row from their rank among
pieces of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tillwatch.llm.text import stored
from tillwatch.llm.token_counts import byte_symbols

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
BATCH = 500
#: Bound on the characters and token ids of remembered words, counting 24 for each word's own cost.
REMEMBERED = 14_000_000
#: The tokenizer's own split pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Texts of these characters alone need no Unicode normalisation, and every library splits them alike.
PLAIN = regex.compile(r"[\t\n\r\x20-\x7E\xA1-\xAC\xAE-ſ]*")


class WordTokenizer:
    """Token ids of texts by the tokenizer file, merging each distinct word once while it is remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.words: dict[str, bytes] = {}
        self.size = 0

    def _word(self, word: str) -> bytes:
        merged = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))
        return np.array([token.id for token in merged], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if "<|" in text or not PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = WORDS.findall(text.lower())
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if self.size > REMEMBERED:
                self.words.clear()
                self.size = 0
            new = {word: self._word(word) for word in set(words).difference(self.words)}
            self.words.update(new)
            self.size += sum(24 + len(word) + len(ids) // 4 for word, ids in new.items())
            return b"".join(map(self.words.__getitem__, words))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One per file and worker, so that tasks share the remembered words."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every piece: a text's token ids and ``end_id``, cut at the capacity.

    ``ids`` holds unsigned 32-bit numbers, little-endian. A null or empty text is the end id alone.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                part = frame.iloc[at:at + BATCH]
                rows = [(doc, start // capacity, start, ids[4 * start:4 * (start + capacity)])
                        for doc, ids in zip(part["doc"], (encoder.encode(text) + end for text in part["text"]))
                        for start in range(0, len(ids) // 4, capacity)]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])
                yield out.astype({"doc_id": part["doc"].dtype}).assign(length=out["ids"].str.len() // 4)

    source = docs.select(F.col(id_col).cast("string").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    return source.mapInPandas(run, "doc_id string, piece int, start long, length int, ids binary").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``, long ones first where several fit."""
    mask, reach, states = (1 << room + 1) - 1, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, step = min(int(counts[length]), room // length), 1
        while left:  # one, two, four ... pieces of this length at once
            take = min(step, left)
            states.append((length, take, reach))
            reach |= reach << length * take & mask
            left, step = left - take, 2 * step
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(states):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_rows(counts: np.ndarray) -> pd.DataFrame:
    """Which pieces share a row, from the number of pieces by length (index 0 is unused; the last index is the capacity).

    One line per length of a combination: the pieces of that length ranked
    ``first_rank`` to before ``end_rank`` lie ``each`` to a row, from row
    ``first_row`` on, starting at ``offset``.
    """
    counts, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    used, row, lines = np.zeros(capacity + 1, np.int64), 0, []
    longest = capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return pd.DataFrame(lines, columns=["length", "first_rank", "end_rank", "each", "first_row", "offset"], dtype="int64")
        counts[longest] -= 1
        chosen = fullest(counts, capacity - longest) if longest < capacity else {}
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(int(counts[length]) // each for length, each in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            lines.append((length, used[length], used[length] + times * each, each, row, offset))
            counts[length] -= times * each
            used[length] += times * each
            offset += length * each
        row += times


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their row and their place in it, without gaps.

    ``pieces`` needs a column ``length`` from 1 to the capacity; other columns
    stay, but for the two that are added. The pieces are written once to the
    shared folder, so that ranks refer to fixed rows.
    """
    def number(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, np.int64)
        for column in columns:
            yield column.groupby(column).cumcount() + seen[column.to_numpy()]
            seen += np.bincount(column.to_numpy(), minlength=capacity + 1)

    number.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    numbered = stored(pieces.drop("sequence_id", "offset").withColumn("__task", F.spark_partition_id()).withColumn(
        "__number", F.pandas_udf(number, "long").asNondeterministic()(F.col("length"))), "packing")
    by_task = numbered.groupBy("__task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    plan = plan_rows(counts)
    lines = plan.sort_values(["length", "first_rank"]).to_numpy()

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        spread = np.int64(2 ** 40)  # ranks of one length lie apart from those of the next
        line = lines[np.searchsorted(lines[:, 0] * spread + lines[:, 1], length * spread + rank, side="right") - 1]
        at = rank - line[:, 1]
        return pd.DataFrame({"sequence_id": line[:, 4] + at // line[:, 3], "offset": line[:, 5] + at % line[:, 3] * length})

    place.__annotations__ = {"length": pd.Series, "rank": pd.Series, "return": pd.DataFrame}
    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("__task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    placed = numbered.join(ranks, ["__task", "length"]).withColumn("__place", F.pandas_udf(place, "sequence_id long, offset long")(
        F.col("length").cast("long"), F.col("__before") + F.col("__number")))
    return placed.select(*pieces.drop("sequence_id", "offset").columns, "__place.sequence_id", "__place.offset")
