"""Group the spelling variants of words: names and terms that differ from a far more frequent word by one letter.

Two words differ by one edit exactly if their common prefix and common suffix
together are as long as the longer word, less one. To compare few pairs, a word
is cut into short parts, and meets the words that agree with it in all parts but
one. Words that meet are laid out as padded matrices of code points, and blocks
of rows are compared with each other, column by column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

from tillwatch.llm.text import stored

LETTERS = "A-Za-zÀ-ÿ"
#: A word is cut into parts of two letters, or into this many longer ones. So each group of words that meet is small.
PARTS = 16
BLOCK, TILE_ROWS, REMEMBERED = 64, 30_000, 300_000
JOB = "spelling"


def word_counts(texts: DataFrame, least_length: int = 7, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of at least some length occurs, with A-Z as lower case. Null texts have none.

    Each task counts its own words first, so a frequent word is sent on a few times only.
    """
    words = regex.compile(f"[{LETTERS}]{{{least_length},}}+")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words.findall(text.encode().lower().decode()))  # bytes know small letters for A-Z only
                if len(seen) > REMEMBERED:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    found = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"))
    return found.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(length: np.ndarray | Column):
    """How many parts a word of some length is cut into."""
    if isinstance(length, Column):
        return F.least(F.ceil(length / 2), F.lit(PARTS)).cast("int")
    return np.minimum((length + 1) // 2, PARTS)


def meetings(words: DataFrame) -> DataFrame:
    """Each word once per part that may hold an edit: ``size`` (the longer word's), ``part`` and a ``key`` of all else.

    A word meets those of its own length, and, as the shorter or the longer of two, those one letter apart.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    cut = sized.select("*", F.explode(F.sequence(F.lit(0), _parts(F.col("size")) - 1)).alias("part"))
    start, end = (F.floor(F.col("size") * (F.col("part") + more) / _parts(F.col("size"))).cast("int") for more in (0, 1))
    prefix = F.substring("word", F.lit(1), start)
    suffix = F.when(end < F.col("size"), F.substring("word", F.length("word") - F.col("size") + end + 1, F.col("size"))).otherwise("")
    return cut.withColumn("key", F.xxhash64("size", "part", prefix, suffix))


def common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The common prefix of every row of each left block with every row of its right block."""
    alive = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    length = np.zeros(alive.shape, np.int32)
    for column in range(left.shape[2]):
        alive &= left[:, :, None, column] == right[:, None, :, column]
        if not alive.any():
            break
        length += alive
    return length


def one_edit_apart(words: np.ndarray, part: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, one of them of length ``size``, that differ by one edit within their part.

    Rows are sorted by part and key. An edit that several places explain counts for the last of them,
    so each pair of words is found in one part only.
    """
    count, lengths = len(words), np.array([len(w) for w in words], np.int32)
    side = max(1, min(BLOCK, (1 << 20) // size))
    blocks = -(-count // side)
    codes = np.zeros((2, blocks * side, size), np.uint32)
    for way, step in enumerate((1, -1)):
        codes[way, :count] = np.array([w[::step] for w in words], f"U{size}").view(np.uint32).reshape(count, size)
    codes = codes.reshape(2, blocks, side, size)
    pad = lambda values, fill: np.concatenate([values, np.full(blocks * side - count, fill, values.dtype)]).reshape(blocks, side)
    lengths, part = pad(lengths, 0), pad(part, -1)
    first, last = key[::side], key[np.minimum(np.arange(1, blocks + 1) * side, count) - 1]
    cuts, found = size * np.arange(_parts(size) + 1) // _parts(size), []
    for apart in range(blocks):
        pairs = np.arange(blocks - apart)
        if apart:  # blocks further on matter only to a group that reaches into them
            pairs = pairs[last[pairs] == first[pairs + apart]]
            if not len(pairs):
                break
        for at in range(0, len(pairs), 16):
            a = pairs[at:at + 16]
            b = a + apart
            prefix, suffix = (common_prefix(codes[way, a], codes[way, b]) for way in (0, 1))
            near = (prefix + suffix >= size - 1) & (part[a][:, :, None] == part[b][:, None, :])
            near &= np.maximum(lengths[a][:, :, None], lengths[b][:, None, :]) == size
            near &= (prefix < size) & (np.searchsorted(cuts, prefix, side="right") - 1 == part[a][:, :, None])
            if not apart:
                near &= np.triu(np.ones((side, side), bool), 1)
            block, row, column = np.nonzero(near)
            found.append((a[block] * side + row, b[block] * side + column))
    return tuple(np.concatenate(rows) for rows in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, n``: every two words that differ by one inserted, deleted or replaced letter, both ways round.

    ``n`` is the count of ``near``. Each word has few such pairs: they are bounded by its length and the alphabet.
    """
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"word": [], "near": [], "n": []}).astype({"n": "int64"})]
        for size, rows in tile.groupby("size"):
            rows = rows[rows.duplicated(["part", "key"], keep=False)].sort_values(["part", "key"])
            if len(rows):
                word, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
                a, b = one_edit_apart(word, rows["part"].to_numpy(), rows["key"].to_numpy(), size)
                found += [pd.DataFrame({"word": word[x], "near": word[y], "n": n[y]}) for x, y in ((a, b), (b, a))]
        return pd.concat(found)

    met = meetings(words)
    letters = words.agg(F.coalesce(F.sum(F.length("word") + 2), F.lit(0))).first()[0]  # about as many meetings
    return met.groupBy(F.pmod("key", F.lit(1 + letters // TILE_ROWS)).alias("tile")).applyInPandas(compare, "word string, near string, n long")


def spelling_variants(texts: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of some length and count.

    ``n_near`` is the number of words one edit away. ``form`` is the most
    frequent of them (of equals the first in code-point order) if it occurs at
    least ``ratio`` times as often as the word, else null. ``root`` is where
    following forms ends: the word itself if it has none. Null and empty texts
    have no words; an empty table gives an empty one.
    """
    words = stored(word_counts(texts, least_length, text_col).where(F.col("n") >= least_count), JOB)
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    placed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form")).select("word", "n", "n_near", "form.*"), JOB)
    # Counts grow at least by the ratio with every step to a form, so few steps lead to the root. Each round doubles them.
    steps = placed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), JOB)
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return placed.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
