"""Count the tokens of texts by byte-pair merging, without making any token ids.

A word starts as one symbol per byte, linked in a list. A heap holds the
adjacent pairs that the vocabulary can merge; the pair of the lowest rank is
merged until none is left. A word has as many tokens as it had symbols, less
the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, functions as F

TOKENIZER = "byte_bpe_50k.json"
#: The split pattern of byte-level tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bound on the characters of remembered words, counting 24 for each word's own cost.
REMEMBERED = 15_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenCounter(dict):
    """Token counts of words, remembered up to a bound; ``count`` does whole texts."""

    def __init__(self, path: str):
        super().__init__()
        self.size = 0
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        plain = lambda token: bytes(symbols[c] for c in token)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.bytes = [bytes([i]) for i in range(256)]
        added = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.added = regex.compile("|".join(added)) if added else None

    def __missing__(self, word: str) -> int:
        if self.size >= REMEMBERED:
            self.clear()
            self.size = 0
        self.size += 24 + len(word)
        value = self[word] = self.merge(word.encode())
        return value

    def merge(self, word: bytes) -> int:
        """The number of tokens of one word."""
        rank = self.ranks.get
        symbol = [self.bytes[b] for b in word]
        size = tokens = len(symbol)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, pair) for i, pair in enumerate(zip(symbol, symbol[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            _, i, (left, right) = heappop(heap)
            j = after[i]
            if symbol[i] != left or j >= size or symbol[j] != right:
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = left + right, None
            tokens -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := rank(pair := (symbol[i], symbol[k]))) is not None:
                    heappush(heap, (r, i, pair))
            if (h := before[i]) >= 0 and (r := rank(pair := (symbol[h], symbol[i]))) is not None:
                heappush(heap, (r, h, pair))
        return tokens

    def count(self, text: str) -> int:
        """The number of tokens of a text; special strings of the vocabulary count as one each."""
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(part))) for part in parts)
        return sum(map(self.__getitem__, WORDS.findall(text)))


@cache
def token_counter(path: str) -> TokenCounter:
    """One per file and worker, so that tasks share the remembered words."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column by a byte-level tokenizer file; a null text has none."""
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer)
        for column in columns:
            yield pd.Series([counter.count(text) for text in column], dtype="int64")

    run.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "long")(F.coalesce(text, F.lit("")))
