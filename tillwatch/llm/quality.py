"""Score text quality with a linear classifier over n-grams: a support vector machine on naive Bayes features.

The features say which n-grams of words and of word shapes a text holds. Each is
scaled by the logarithm of how much more often good texts hold it than bad ones,
then a hinge-loss model is fitted by dual coordinate descent. A word's shape
keeps its order of capitals, small letters, digits and signs ("Ab%" for
"Hello%%%"), and a word equal to the one before has a shape of its own, so
shouting, markup, symbol noise and stuttering show in any language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tillwatch.llm.text import hashed_words, mix, sequence_hashes

FEATURES = 1 << 18
#: Bound on the labelled texts that the model is fitted on, half of them of either label where there are enough.
FIT_ROWS = 12_000
BATCH, EPOCHS, COST = 200, 12, 1.0


def _shape_bytes() -> np.ndarray:
    kinds = np.arange(256, dtype=np.uint8)
    kinds[ord("0"):ord("9") + 1] = ord("0")
    kinds[ord("A"):ord("Z") + 1] = ord("A")
    kinds[ord("a"):ord("z") + 1] = ord("b")
    kinds[128:] = ord("b")
    return kinds


_SHAPES = _shape_bytes()


def _shape(text: bytes) -> bytes:
    kinds = _SHAPES[np.frombuffer(text, np.uint8)]
    return kinds[np.concatenate([[True], kinds[1:] != kinds[:-1]])].tobytes() if len(kinds) else b""


def features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Per text, the distinct feature numbers of its one- and two-word runs and its one- to three-shape runs."""
    words, counts = hashed_words(texts, lower=True)
    shapes, _ = hashed_words([_shape(text) for text in texts])
    shapes[1:][words[1:] == words[:-1]] = 1
    ends = np.cumsum(counts)[:-1]
    found = []
    for word, shape in zip(np.split(words, ends), np.split(shapes, ends)):
        runs = [sequence_hashes(word, 1, 1), sequence_hashes(word, 2, 2), *(sequence_hashes(shape, n, 2 + n) for n in (1, 2, 3))]
        seen = np.zeros(FEATURES, bool)
        seen[np.concatenate(runs) & np.uint64(FEATURES - 1)] = True
        found.append(np.flatnonzero(seen).astype(np.int32))
    return found


def fit(rows: Sequence[np.ndarray], good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Feature weights, and the slope and shift that turn a margin into a probability.

    Every fourth row is left out of the fit and used to set slope and shift,
    with the given row weights.
    """
    counts = np.ones((2, FEATURES))
    train = np.flatnonzero(np.arange(len(rows)) % 4 != 3)
    check = np.flatnonzero(np.arange(len(rows)) % 4 == 3)
    for i in train:
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[row] / (np.linalg.norm(ratio[row]) or 1.0) for row in rows]
    model, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(train):
            sign = 1.0 if good[i] else -1.0
            slack = sign * (model[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), COST)  # each row has length 1, and 1 for the bias
            if new != dual[i]:
                model[rows[i]] += (new - dual[i]) * sign * values[i]
                bias += (new - dual[i]) * sign
                dual[i] = new
    margin = np.array([model[rows[i]] @ values[i] + bias for i in check])
    target, weight = good[check].astype(float), weights[check]
    slope, shift = 1.0, 0.0
    for _ in range(100):  # Newton steps of a logistic fit, held back by a small penalty
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        pull, curve = weight * (target - p), weight * p * (1 - p)
        step = np.linalg.solve([[(curve * margin ** 2).sum() + 1, (curve * margin).sum()], [(curve * margin).sum(), curve.sum() + 1]],
                               [(pull * margin).sum() - slope + 1, pull.sum() - shift])
        slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
    return np.stack([model * ratio, ratio ** 2]).astype(np.float32), float(slope), float(shift + slope * bias)


class QualityModel:
    """A fitted model; ``score`` gives the probability of a good text for a text column."""

    def __init__(self, weights: np.ndarray, slope: float, shift: float):
        self.weights, self.slope, self.shift = weights, slope, shift

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        sums = np.array([self.weights[:, row].sum(axis=1, dtype=np.float64) for row in features(texts)]).reshape(-1, 2)
        margin = self.slope * sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1e-12)) + self.shift
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def score(self, text: Column) -> Column:
        def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for column in columns:
                texts = column.tolist()
                parts = [self.margins(texts[i:i + BATCH]) for i in range(0, len(texts), BATCH)]
                yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

        run.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(F.coalesce(text, F.lit("")).cast("binary"))


def train_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``fit_rows`` labelled texts, taken in an order that is the same on every run.

    Rows without an id or with a label other than 0 and 1 are left out; an id
    with several labels has its lowest. If a label has no text at all, every
    text scores the share of good labels, or 0.5 without any labels.
    """
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc"))
             .agg(F.min(label_col).alias("label")).where("doc is not null"))
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if len(totals) < 2:
        return QualityModel(np.zeros((2, FEATURES), np.float32), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    taken = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc"), "doc").limit(fit_rows // 2) for label in (0, 1)]
    # At most fit_rows ids and labels: a few hundred kilobytes.
    sample = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(taken[0].union(taken[1])), "doc")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc", "label"]].assign(row=[row.tobytes() for row in features(frame["text"].tolist())])

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc", ignore_index=True)
        good = frame["label"].to_numpy() == 1
        if good.all() or not good.any() or len(frame) < 8:
            weights, slope, shift = np.zeros((2, FEATURES), np.float32), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        else:
            weight = np.where(good, share / good.mean(), (1 - share) / (1 - good.mean()))
            weights, slope, shift = fit([np.frombuffer(row, np.int32) for row in frame["row"]], good, weight)
        return pd.DataFrame({"weights": [weights.tobytes()], "slope": [slope], "shift": [shift]})

    rows = sample.mapInPandas(encode, "doc long, label int, row binary")
    model = rows.groupBy().applyInPandas(train, "weights binary, slope double, shift double").first()
    if model is None:
        return QualityModel(np.zeros((2, FEATURES), np.float32), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    return QualityModel(np.frombuffer(model["weights"], np.float32).reshape(2, -1), model["slope"], model["shift"])
