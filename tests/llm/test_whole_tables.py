"""Corpus queries over whole tables, every row against a plain loop in Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillwatch.llm import queries

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return text.encode().translate(bytes.maketrans(UPPER, LOWER)).decode()


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def texts(spark, odd):
    return dict(map(tuple, spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()))


def test_every_search_result(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {i: np.floor(np.array(v, float) * 64) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()}
    expected = []
    for query in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:20]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found(queries.most_similar_vectors(spark, odd), "query_id", "rank", "vec_id", "score") == sorted(expected)


def test_every_line(spark, odd, texts):
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = []
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert found(queries.repeated_line_removal(spark, odd), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected)


def test_every_benchmark_passage(spark, odd, texts):
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = split(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    expected = []
    for doc, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        expected.append((doc, len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert found(queries.benchmark_contamination(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected)


def test_every_repeated_passage(spark, odd, texts):
    first, expected = {}, []
    for doc in sorted(texts):
        words = words_of(texts[doc])
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, window in enumerate(windows) if first.setdefault(window, doc) != doc for j in range(i, i + 13)}
        expected.append((doc, len(words), len(gone), digest(" ".join(word for i, word in enumerate(words) if i not in gone))))
    assert found(queries.repeated_passage_removal(spark, odd), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_every_near_duplicate(spark, odd, texts):
    sets, holders = {}, defaultdict(list)
    for doc, text in sorted(texts.items()):
        words = words_of(lower(text or ""))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    group = {doc: doc for doc in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, shingles in sets.items():
        for other, shared in Counter(o for shingle in shingles for o in holders[shingle] if o < doc).items():
            if 100 * shared >= 80 * (len(shingles) + len(sets[other]) - shared):
                a, b = sorted((root(doc), root(other)))
                group[b] = a
    expected = [(doc, len(shingles), root(doc), root(doc) == doc) for doc, shingles in sets.items()]
    assert found(queries.near_duplicate_groups(spark, odd), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_every_token_of_the_class_model(spark, odd, texts):
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 7 == 2
    tokens = {doc: [*words_of(lower(text or "")), None] for doc, text in texts.items()}
    counts = Counter(token for doc, some in tokens.items() if not held_out(doc) for token in some)
    total, scale = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    rows = queries.text_likelihood(spark, odd).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == sorted(
        (doc, held_out(doc), len(some), sum(token in counts for token in some), total) for doc, some in tokens.items())
    for row in rows:
        assert math.isclose(row.base_score, sum(math.log10((counts[token] + 1) / scale) for token in tokens[row.doc_id]), rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.5 * sum(r.n_tokens for r in unseen)
