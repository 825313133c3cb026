"""Helpers shared by the corpus operators: ASCII lower case, word hashes, working tables and blocks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwatch.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a text of plain ASCII takes the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared working folder and read it back.

    Later steps then read one fixed copy that survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte, 0 for the six ASCII blanks; with ``lower``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[[9, 10, 11, 12, 13, 32]] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_BASE = 0x5851F42D4C957F2D
#: Bytes hashed in one step, which bounds the memory of a step however long the texts are.
STEP = 1 << 18


def _powers(factor: int) -> np.ndarray:
    """The powers of a factor modulo 2^64, from its 0th to that of a whole step."""
    steps = np.full(STEP + 1, np.uint64(factor))
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2 ** 64))


def hashed_words(texts: Sequence[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words between ASCII blanks, text after text, and the word count of each text.

    A word's hash is a polynomial over its bytes, read off running sums, so all
    words of a step are hashed by a few array operations. A word that goes on
    in the next step is continued there.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    hashes, begins, open_bytes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for at in range(0, len(data), STEP):
        values = _VALUES[lower][data[at:at + STEP]]
        edge = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        begin, end = edge[::2], edge[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _POWERS[:len(values)])])
        found = (sums[end] - sums[begin]) * _INVERSES[begin]
        length = int(end[-1] - begin[-1]) if len(end) and end[-1] == len(values) else 0
        if open_bytes and len(begin) and begin[0] == 0:
            hashes[-1][-1:] += found[:1] * np.uint64(pow(_BASE, open_bytes, 2 ** 64))
            length += open_bytes if len(begin) == 1 and length else 0
            found, begin = found[1:], begin[1:]
        open_bytes = length
        if len(found):
            hashes.append(found)
            begins.append(begin + at)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix(np.concatenate(hashes)), np.diff(np.searchsorted(np.concatenate(begins), starts))


def sequence_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)
    for i in range(size):
        total += words[i:i + count] * factors[i]
    return mix(total + np.uint64(size))


def batches(frames: Iterable, rows: int):
    """Cut the frames of a task into smaller ones, to bound the memory of one step."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def by_size(frame, column: str = "text", size: int = 1 << 22):
    """Cut a frame into runs of rows whose texts have about ``size`` bytes together; a longer text may stand alone."""
    run = np.cumsum([len(text) for text in frame[column]]) // size
    cuts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(frame)]):
        yield frame.iloc[start:end]
