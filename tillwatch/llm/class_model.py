"""Score texts with a class-based word model.

Words are put into classes, and a text's probability is that of each word's
class after the class before it, times the word's share of its class. Exchange
clustering finds the classes: words move to the class that makes the corpus
likelier, half of them in each round, until the rounds end. The most frequent
words are exchanged first, on the counts of their pairs. Every other word is
then exchanged among classes of its own, by the last frequent words it was seen
after. Once all words have a class, the classes of all neighbours are counted.

Words are handled as 64-bit hashes. Word counts and classes stay in tables that
are split by word; blocks of documents ask for their distinct words only. Each
text is sent once: what comes back has the class of every token, from which both
the counts of neighbours and the scores are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tillwatch.llm.text import batches, by_size, hashed_words, stored

#: Classes of context words, and as many of all other words; one more class stands for unseen words.
CLASSES = 64
UNSEEN = 2 * CLASSES
KINDS = UNSEEN + 1
#: How many of the most frequent words are context when classes are sought. The model counts every word as history.
CONTEXT_WORDS = 20_000
ROUNDS, REST_ROUNDS = 8, 2
BLOCK_BYTES = 8_000_000
#: Counts that a task gathers before it sums them and sends them on.
COUNTED = 1_000_000
#: Words whose histories are looked at in one step.
STEP_WORDS = 50_000
END = np.uint64(1)
JOB = "class-model"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, an end mark after each text, and the token count of each."""
    words, counts = hashed_words(texts, lower=True)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length(F.col(text_col).cast("string"))), F.lit(0))).first()[0]


def _rank(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word among sorted known words, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def _histories(rank: np.ndarray, end: int) -> np.ndarray:
    """The last context word before each token; texts begin after an end mark."""
    last = np.maximum.accumulate(np.where(rank >= 0, np.arange(1, len(rank) + 1), 0))
    return np.concatenate([[end], rank])[np.concatenate([[0], last[:-1]])]


def _summed(counts: np.ndarray, *keys: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, the first key first, and the sum of each one's counts."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    new = np.any([np.diff(key, prepend=~key[:1]) != 0 for key in keys], axis=0)
    cuts = np.flatnonzero(new)
    return [*(key[cuts] for key in keys), np.add.reduceat(counts[order].astype(np.int64), cuts) if len(cuts) else np.empty(0, np.int64)]


def _gathered(frames: Iterator[pd.DataFrame], count: Callable[[np.ndarray], tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Keys and counts that ``count`` finds among tokens, summed over many texts, so that what they share is sent on once."""
    held, size = [], 0
    for frame in frames:
        for part in by_size(frame):
            held.append(count(tokens(part["text"].tolist())[0]))
            size += len(held[-1][-1])
            if size > COUNTED:
                *keys, n = map(np.concatenate, zip(*held))
                held, size = [], 0
                yield _summed(n, *keys)
    if held:
        *keys, n = map(np.concatenate, zip(*held))
        yield _summed(n, *keys)


def _gaps(keys: np.ndarray) -> bytes:
    """Ascending keys as the gaps between them, all lowest bytes first; most higher bytes are 0 and compress to little."""
    return np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _read_gaps(column: pd.Series) -> np.ndarray:
    planes = (np.frombuffer(packed, np.uint8).reshape(8, -1) for packed in column)
    return np.concatenate([np.empty(0, np.int64), *(np.cumsum(np.ascontiguousarray(p.T).view(np.int64).ravel()) for p in planes)])


def _dealt(part: np.ndarray, pack: dict[str, Callable[[np.ndarray], bytes]] | None = None, **columns: np.ndarray) -> pd.DataFrame:
    """One row per part, with its numbers packed, in their order."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
    rows = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
    packed = {k: [(pack or {}).get(k, np.ndarray.tobytes)(v[r]) for r in rows] for k, v in columns.items()}
    return pd.DataFrame({"part": part[order[cuts]].astype(np.int64)} | packed)


def _read(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in column)])


def _weights(pairs: np.ndarray) -> np.ndarray:
    """Per history and class, what one more such pair adds to the log-likelihood."""
    return np.log(pairs + 0.1) - np.log(pairs.sum(axis=0) + 1)


def _cells(found: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"cell": np.flatnonzero(found), "n": found[found > 0].astype(np.int64)})


def _pair_counts(rows: DataFrame, width: int, height: int = CLASSES) -> np.ndarray:
    """The sum of ``cell, n`` rows as a matrix of histories and classes; at most one row per cell reaches the driver."""
    pairs = np.zeros(height * width)
    for cell, n in rows.groupBy("cell").agg(F.sum("n")).collect():
        pairs[cell] = n
    return pairs.reshape(height, width)


@dataclass
class WordClasses:
    """Counts and classes of all words, in a table split by word, with the totals of the training texts."""

    table: DataFrame
    parts: int
    class_total: np.ndarray
    total: int
    distinct: int


@dataclass
class ClassModel:
    """Words with their classes, and the log10 chance of each class after each class."""

    words: WordClasses
    class_log: np.ndarray


def _labelled(docs: DataFrame, words: WordClasses, id_col: str, text_col: str, learn: Column | None = None) -> DataFrame:
    """Per text: its id as ``doc``, ``learn``, the sums that need no neighbours, and of every token its class and whether its word was seen once.

    Texts are dealt into blocks of like size, which look up their distinct words together.
    """
    parts, scale, class_total = words.parts, words.total + words.distinct + 1, words.class_total
    blocks = 1 + _text_bytes(docs, text_col) // BLOCK_BYTES
    source = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
                         F.lit(True).alias("learn") if learn is None else F.coalesce(learn, F.lit(False)).alias("learn"))
    source = source.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)))

    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        found = np.unique(np.concatenate([np.unique(tokens(part["text"].tolist())[0]) for part in by_size(frame)]))
        return _dealt(found % np.uint64(parts), words=found).assign(block=frame["block"].iloc[0])

    def answer(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        known, counts, kinds = _read(table["words"], np.uint64), _read(table["counts"], np.int64), _read(table["kinds"], np.uint8)
        rows = []
        for block, found in zip(asked["block"], asked["words"]):
            at = _rank(np.frombuffer(found, np.uint64), known)
            at = at[at >= 0]
            rows.append((block, known[at].tobytes(), counts[at].tobytes(), kinds[at].tobytes()))
        return pd.DataFrame(rows, columns=["block", "words", "counts", "kinds"])

    def label(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = _read(answers["words"], np.uint64)
        order = np.argsort(known)
        known = known[order]
        counts = np.append(_read(answers["counts"], np.int64)[order], 0)  # the last entry is that of unseen words
        kinds = np.append(_read(answers["kinds"], np.uint8)[order], np.uint8(UNSEEN))
        base, share = np.log10((counts + 1) / scale), np.log10(np.maximum(counts, 1) / class_total[kinds])
        out = []
        for part in by_size(texts):
            found, sizes = tokens(part["text"].tolist())
            at = _rank(found, known)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            kind, once = kinds[at], counts[at] == 1
            out.append(pd.DataFrame({
                "doc": part["doc"].to_numpy(), "learn": part["learn"].to_numpy(), "n_tokens": sizes,
                "n_known": np.add.reduceat((at >= 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base[at], starts), "share_score": np.add.reduceat(share[at], starts),
                "kinds": [kind[a:b].tobytes() for a, b in zip(starts, ends)], "once": [once[a:b].tobytes() for a, b in zip(starts, ends)]}))
        return pd.concat(out)

    asked = source.groupBy("block").applyInPandas(ask, "part long, words binary, block long")
    answers = asked.groupBy("part").cogroup(words.table.groupBy("part")).applyInPandas(answer, "block long, words binary, counts binary, kinds binary")
    kind = docs.schema[id_col].dataType.simpleString()
    return source.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        label, f"doc {kind}, learn boolean, n_tokens long, n_known long, base_score double, share_score double, kinds binary, once binary")


def _class_log(labelled: DataFrame) -> np.ndarray:
    """The log10 chance of each class after each class, over all tokens; words seen once also count as unseen words."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(KINDS * KINDS, np.int64)
        for frame in frames:
            kind, once = _read(frame["kinds"], np.uint8).astype(np.int64), _read(frame["once"], np.bool_)
            before, once_before = np.roll(kind, 1), np.roll(once, 1)  # the last token is an end mark, as before the first
            for rows, key in ((slice(None), before * KINDS + kind), (once, before * KINDS + UNSEEN),
                              (once_before, UNSEEN * KINDS + kind), (once & once_before, np.full(len(kind), KINDS * KINDS - 1))):
                cells += np.bincount(key[rows], minlength=KINDS * KINDS)
        yield _cells(cells)

    follows = _pair_counts(labelled.select("kinds", "once").mapInPandas(count, "cell int, n long"), KINDS, KINDS)
    follows[:, UNSEEN] += 0.5  # an unseen word is possible after any history
    overall = follows[:UNSEEN].sum(axis=0) + 1e-3
    return np.log10((follows + 10 * overall / overall.sum()) / (follows.sum(axis=1, keepdims=True) + 10))


def _scores(labelled: DataFrame, class_log: np.ndarray, id_col: str) -> DataFrame:
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                kind = _read(frame["kinds"], np.uint8)
                sizes = frame["n_tokens"].to_numpy()
                by_class = np.add.reduceat(class_log[np.roll(kind, 1), kind], np.cumsum(sizes) - sizes)
                yield frame[["doc", "n_tokens", "n_known", "base_score"]].assign(score=by_class + frame["share_score"])

    kind = labelled.schema["doc"].dataType.simpleString()
    return labelled.select("doc", "n_tokens", "n_known", "base_score", "share_score", "kinds").mapInPandas(
        score, f"doc {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("doc", id_col)


def _exchange(pairs: DataFrame, size: int) -> np.ndarray:
    """Classes of the context words from their packed pair counts."""
    classes = np.arange(size) % CLASSES

    def profile(frame: pd.DataFrame, side: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the words of some parts: each word, and how often it stands beside each class on one side."""
        key, n = _read_gaps(frame[f"pair{side}"]), _read(frame[f"n{side}"], np.int64)
        new = np.diff(key // size, prepend=-1) != 0
        words, at = (key // size)[new], np.cumsum(new) - 1
        return words, np.bincount(at * CLASSES + classes[key % size], n, len(words) * CLASSES).reshape(-1, CLASSES)

    for turn in range(ROUNDS):
        def count(frames: Iterator[pd.DataFrame], classes: np.ndarray = classes) -> Iterator[pd.DataFrame]:
            for frame in batches(frames, 1):
                words, before = profile(frame, 0, classes)
                cells = np.zeros((CLASSES, CLASSES))
                np.add.at(cells, classes[words], before)
                yield _cells(cells.T.ravel())

        joint = _pair_counts(pairs.mapInPandas(count, "cell int, n long"), CLASSES)
        before_weight, after_weight = _weights(joint), _weights(joint.T)

        def move(frames: Iterator[pd.DataFrame], classes: np.ndarray = classes, turn: int = turn) -> Iterator[pd.DataFrame]:
            for frame in batches(frames, 1):
                gain: dict[int, np.ndarray] = {}
                for side, weight in ((0, before_weight), (1, after_weight)):
                    for word, row in zip(*(lambda w, p: (w.tolist(), p @ weight))(*profile(frame, side, classes))):
                        gain[word] = gain.get(word, 0) + row
                yield pd.DataFrame([(w, int(g.argmax())) for w, g in gain.items() if (w // CLASSES + turn) % 2], columns=["word", "to"])

        moved = pairs.mapInPandas(move, "word int, to int").toPandas()  # at most one row per context word
        classes = classes.copy()
        classes[moved["word"].to_numpy(int)] = moved["to"].to_numpy(int)
    return classes


def learn_words(docs: DataFrame, text_col: str = "text", context_words: int = CONTEXT_WORDS) -> WordClasses:
    """Count and classify the words of all texts; null texts count as empty."""
    # Texts grow faster than their vocabulary. Parts that grow with the root keep requests, one per block and part, few.
    text_bytes = _text_bytes(docs, text_col)
    parts = 4 + ceil(sqrt(text_bytes / 1_000_000))
    pair_parts = min(1 + text_bytes // 3_000_000, 1024)  # there are at most context_words ** 2 pairs
    source = docs.select(F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, n in _gathered(frames, lambda words: np.unique(words, return_counts=True)):
            yield _dealt(words % np.uint64(parts), words=words, counts=n)

    def frequent(frame: pd.DataFrame) -> pd.DataFrame:
        words, n = _summed(_read(frame["counts"], np.int64), _read(frame["words"], np.uint64))
        top = np.argsort(-n, kind="stable")[:context_words]
        return pd.DataFrame({"words": [words[top].tobytes()], "counts": [n[top].tobytes()], "total": n.sum(), "distinct": len(n)})

    counted = stored(source.mapInPandas(count, "part long, words binary, counts binary").groupBy("part").applyInPandas(
        frequent, "words binary, counts binary, total long, distinct long"), JOB)
    all_tokens, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"word": _read(frame["words"], np.int64), "n": _read(frame["counts"], np.int64)})

    top = counted.select("words", "counts").mapInPandas(unpack, "word long, n long").orderBy(F.desc("n"), "word").limit(context_words).toPandas()
    context = np.unique(np.append(top["word"].to_numpy(np.int64).view(np.uint64), END))
    size, end = len(context), int(np.searchsorted(context, END))

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def count(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rank = _rank(words, context)
            return np.unique((rank * size + _histories(rank, end))[rank >= 0], return_counts=True)

        for key, n in _gathered(frames, count):
            yield _dealt(key // size % pair_parts, {"keys": _gaps}, keys=key, counts=n.astype(np.uint32)).assign(side=0)
            key = key % size * size + key // size
            order = np.argsort(key)
            key, n = key[order], n[order]
            yield _dealt(key // size % pair_parts, {"keys": _gaps}, keys=key, counts=n.astype(np.uint32)).assign(side=1)

    def join_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        out = {"part": frame["part"].iloc[:1].to_numpy()}
        for side in (0, 1):
            rows = frame[frame["side"] == side]
            key, n = _summed(_read(rows["counts"], np.uint32), _read_gaps(rows["keys"]))
            out |= {f"pair{side}": [_gaps(key)], f"n{side}": [n.tobytes()]}
        return pd.DataFrame(out)

    pairs = stored(source.mapInPandas(pair, "part long, keys binary, counts binary, side int").groupBy("part").applyInPandas(
        join_pairs, "part long, pair0 binary, n0 binary, pair1 binary, n1 binary"), JOB)
    context_class = _exchange(pairs, size)

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often each word was seen after each history class. Context words have a class already, so they are only counted."""
        def count(words: np.ndarray) -> list[np.ndarray]:
            rank = _rank(words, context)
            return _summed(np.ones(len(words), np.int64), words, np.where(rank >= 0, 0, context_class[_histories(rank, end)]).astype(np.uint8))

        for words, after, n in _gathered(frames, count):
            yield _dealt(words % np.uint64(parts), words=words, after=after, counts=n.astype(np.uint32))

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        words, after, n = _summed(_read(frame["counts"], np.uint32), _read(frame["words"], np.uint64), _read(frame["after"], np.uint8))
        words, histories = np.unique(words, return_counts=True)
        return pd.DataFrame({"part": frame["part"].iloc[:1].to_numpy(), "words": [words.tobytes()], "histories": [histories.astype(np.uint8).tobytes()],
                             "after": [after.tobytes()], "counts": [n.tobytes()]})

    seen = stored(source.mapInPandas(rest, "part long, words binary, after binary, counts binary").groupBy("part").applyInPandas(
        gather, "part long, words binary, histories binary, after binary, counts binary"), JOB)

    def classify(frame: pd.DataFrame, weight: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The words of a part with their counts, classes and histories, some at a time."""
        words, histories = _read(frame["words"], np.uint64), _read(frame["histories"], np.uint8)
        after, n = _read(frame["after"], np.uint8), _read(frame["counts"], np.int64)
        ends = np.concatenate([[0], np.cumsum(histories, dtype=np.int64)])
        for i in range(0, len(words), STEP_WORDS):
            some = words[i:i + STEP_WORDS]
            rows = slice(ends[i], ends[i + len(some)])
            at = np.repeat(np.arange(len(some)), histories[i:i + STEP_WORDS])
            profile = np.bincount(at * CLASSES + after[rows], n[rows], len(some) * CLASSES).reshape(-1, CLASSES)
            rank = _rank(some, context)
            kind = np.where(rank >= 0, context_class[rank], CLASSES + (profile @ weight).argmax(axis=1))
            yield some, profile.sum(axis=1).astype(np.int64), kind.astype(np.uint8), profile

    weight = np.eye(CLASSES)
    for _ in range(1 + REST_ROUNDS):
        def cells(frames: Iterator[pd.DataFrame], weight: np.ndarray = weight) -> Iterator[pd.DataFrame]:
            for frame in batches(frames, 1):
                found = np.zeros((2 * CLASSES, CLASSES))
                for _, _, kind, profile in classify(frame, weight):
                    np.add.at(found, kind, profile)
                yield _cells(found.T.ravel())

        joint = _pair_counts(seen.mapInPandas(cells, "cell int, n long"), 2 * CLASSES)
        used, weight = weight, _weights(joint[:, CLASSES:])

    def table(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, 1):
            found = [(words.tobytes(), n.tobytes(), kind.tobytes()) for words, n, kind, _ in classify(frame, used)]
            yield pd.DataFrame(found, columns=["words", "counts", "kinds"]).assign(part=frame["part"].iloc[0])

    words = stored(seen.mapInPandas(table, "words binary, counts binary, kinds binary, part long"), JOB)
    return WordClasses(words, parts, np.append(np.maximum(joint.sum(axis=0), 1), 1), all_tokens, distinct)


def train_classes(docs: DataFrame, text_col: str = "text", context_words: int = CONTEXT_WORDS, id_col: str = "doc_id") -> ClassModel:
    """Learn words, their classes and the order of classes from all texts; null texts count as empty."""
    words = learn_words(docs, text_col, context_words)
    return ClassModel(words, _class_log(_labelled(docs, words, id_col, text_col)))


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text with its end,
    ``base_score`` that of single words with one added to each count. Tokens of
    the training texts are known. Null texts are empty: an end alone.
    """
    return _scores(_labelled(docs, model.words, id_col, text_col), model.class_log, id_col)


def train_and_score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                    context_words: int = CONTEXT_WORDS) -> tuple[ClassModel, DataFrame]:
    """Train on the rows where ``learn`` is true and score all rows, looking up the words of each text once."""
    words = learn_words(docs.where(learn), text_col, context_words)
    labelled = stored(_labelled(docs, words, id_col, text_col, learn), JOB)
    model = ClassModel(words, _class_log(labelled.where("learn")))
    return model, _scores(labelled, model.class_log, id_col)
