"""Encode texts as the ids of a sentencepiece merge vocabulary, and decode ids to texts.

A text starts as one symbol per character. An agenda holds the adjacent pairs
that the vocabulary can merge, best score first and leftmost among equals; the
first pair is merged until none is left. Characters that the vocabulary lacks
become byte pieces. No piece of such a vocabulary goes on behind the blank that
ends a word, so words are merged one by one, and each distinct word once while
it is remembered. Ids and decoded texts of every Arrow batch can be held against
the sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

TOKENIZER = "piece_bpe_32k.model"
BLANK = "▁"
#: A word with the further blanks before it.
WORDS = re.compile(f"{BLANK}({BLANK}*[^{BLANK}]*)")
BATCH = 200
#: An agenda entry is one number: the rank of a pair's score, then the place of its first symbol in this many bits.
PLACE_BITS = 40
FIRST_PLACE = (1 << PLACE_BITS) - 1
#: Bound on the characters and ids of remembered words, counting 24 for each word's own cost.
REMEMBERED = 25_000_000


def _single_marks(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for every byte that is no part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("single-marks", _single_marks)


class PieceCodec(dict):
    """Maps words, without the blank before them, to their packed ids, remembered up to a bound; ``encode`` and ``decode`` do whole texts."""

    def __init__(self, path: str):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        place = {score: at << PLACE_BITS for at, score in enumerate(sorted({library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: place[library.get_score(i)] for piece, i in self.ids.items()}
        self.byte_ids = {int(piece[1:-1], 16): i for i, piece in enumerate(pieces) if library.is_byte(i)}
        if len(self.byte_ids) < 256 or any(library.is_unused(i) for i in range(size)) or library.normalize("a") != f"{BLANK}a":
            raise ValueError("the vocabulary needs a piece for every byte, no unused pieces and a blank before the first word")
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go on behind the blank after a word")
        self.surface = [library.decode([i]).encode() if special[i] else piece.replace(BLANK, " ").encode() for i, piece in enumerate(pieces)]
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.control = {i for i in range(size) if library.is_control(i)}
        self.opening = {i for piece, i in self.ids.items() if piece[0] == BLANK}
        self.size = 0

    def learn(self, words: set[str], check: bool = False) -> None:
        """Remember the ids of new words. With ``check``, the library must encode each of them alike."""
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        found = {word: self.merge(BLANK + word) for word in words}
        if check:
            listed = [word for word in found if word]  # the library gives an empty text no blank
            for word, ids in zip(listed, self.library.encode(listed, num_threads=1)):
                if ids != found[word]:
                    raise ValueError(f"the sentencepiece library encodes this word otherwise: {word[:200]!r}")
        self.update((word, np.array(ids, np.int32).tobytes()) for word, ids in found.items())
        self.size += sum(24 + len(word) + len(ids) for word, ids in found.items())

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        ranks = self.ranks
        symbol = list(word)
        size = len(symbol)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [ranks[pair] + i for i, pair in enumerate(map(str.__add__, word, word[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry & FIRST_PLACE
            j = after[i]
            if not symbol[i] or j == size:
                continue
            piece = symbol[i] + symbol[j]
            if ranks.get(piece) != entry - i:
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = piece, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := piece + symbol[k]) in ranks:
                    heappush(agenda, ranks[pair] + i)
            if (h := before[i]) >= 0 and (pair := symbol[h] + piece) in ranks:
                heappush(agenda, ranks[pair] + h)
        found = []
        for piece in filter(None, symbol):
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.byte_ids[byte] for byte in piece.encode()]
        return found

    def encode(self, texts: Sequence[str], check: bool = False) -> list[np.ndarray]:
        """The ids of each text, merging the words that are new to this batch together."""
        rows = []
        for text in map(self.library.normalize, texts):
            rows.append(WORDS.findall(text) if BLANK * 2 in text else text.split(BLANK)[1:])
        words = set().union(*rows)
        new = words if self.size > REMEMBERED else set(filterfalse(self.__contains__, words))
        if new:
            self.learn(new, check)
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32) for words in rows]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids, without the blank that encoding puts before the first word."""
        runs, start = [], 0
        if not self.control.isdisjoint(ids):  # bytes on both sides of a control piece make no character together
            for i, piece in enumerate(ids):
                if piece in self.control:
                    runs.append(ids[start:i])
                    start = i + 1
        runs = [run for run in (*runs, ids[start:]) if len(run)]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "single-marks") for run in runs)
        return text[1:] if runs and runs[0][0] in self.opening else text


@cache
def piece_codec(path: str) -> PieceCodec:
    """One per file and worker, so that tasks share the remembered words."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", check: bool = True) -> DataFrame:
    """Per row: its id, the ``ids`` of its text and the text ``decoded`` from them.

    A null text is empty and has no ids. With ``check``, the sentencepiece
    library encodes the new words of every batch too, every decoded text is held
    against its source, and the job stops at the first difference.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                texts = part.column(1).to_pylist()
                rows = codec.encode(texts, check)
                decoded = [codec.decode(row.tolist()) for row in rows]
                if check and any(text != back and codec.library.normalize(text).replace(BLANK, " ")[1:] != back for text, back in zip(texts, decoded)):
                    raise ValueError("a text is not what its ids decode to")
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
