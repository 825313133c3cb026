"""Manifest, spelling variants and piece encoding against plain loops, on small texts made up for the test."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import regex
from hypothesis import given, settings, strategies as st

from pyspark.sql import functions as F

from tillwatch.llm import manifest, pieces, spelling

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree long, hash string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """All levels of a Merkle tree of threes."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels, i):
    found = ""
    for level in levels[:-1]:
        found += "".join(level[i // 3 * 3:i] + level[i + 1:i // 3 * 3 + 3])
        i //= 3
    return found


def expected_manifest(rows):
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = sorted(((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), digest("".join(map(field, r[:5])))) for r in rows)
    sources = [(source, tree([r[2] for r in group]), []) for source, group in groupby(leaves, lambda r: r[0])]
    top = tree([levels[-1][0] for _, levels, _ in sources])
    return sorted((leaf, levels[-1][0], top[-1][0], digest(beside(levels, i) + beside(top, s)))
                  for s, (_, levels, _) in enumerate(sources) for i, leaf in enumerate(levels[0]))


@pytest.mark.parametrize("depth", [7, 1])
def test_manifest_equals_a_plain_tree(spark, depth):
    random.seed(1)
    ids = random.sample(range(-50, 200_000), 60) + [None, None, 7, 7, 7, 2 ** 62]
    rows = [(i, random.choice([None, "", "a", "é", "z"]), "en", random.choice([None, 4]), random.choice([None, "", "two\nlines", "é"]), 1, "x") for i in ids]
    rows += rows[:3] + [(1, "alone", None, None, None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = manifest.manifest(docs, received=manifest.leaf("doc_id", "source", "lang", "n_chars", copy), depth=depth).withColumn(
        "accepted", manifest.fold(F.col("received"), F.col("proof")) == F.col("root")).collect()
    assert sorted((r.leaf, r.subroot, r.root, digest(r.proof.replace("*", "").replace(" ", ""))) for r in found) == expected_manifest(rows)
    assert sorted(r.accepted for r in found) == sorted(not (r[0] is not None and r[0] % 2 == 0 and "\n" in (r[4] or "")) for r in rows)
    assert Counter((r.doc_id, r.source) for r in found) == Counter((r[0], r[1]) for r in rows)
    assert manifest.manifest(docs.where("false")).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_blocks_of_rows_find_edits_across_their_borders(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 4)
    words = sorted(f"{a}{b}{c}defgh" for a in "abc" for b in "abcd" for c in ("", "a", "b"))
    found = Counter()
    for part in range(4):  # all words share one key, so every block meets all others
        a, b = spelling.one_edit_apart(np.array(words, object), np.full(36, part), np.zeros(36, int), 8)
        found.update(tuple(sorted((words[x], words[y]))) for x, y in zip(a, b))
    assert found == Counter((v, w) for v in words for w in words if v < w and max(len(v), len(w)) == 8 and one_edit(v, w))


def test_spelling_variants_equal_all_pairs(spark):
    random.seed(2)
    stems = ["abcdefg", "aaaaaaaa", "éclairage", "internationalisation" * 3, "zzzzzzz"]
    change = lambda w: "".join(c for i, c in enumerate(w) if i != cut) if (cut := random.randrange(2 * len(w))) < len(w) else w
    words = [change(change(random.choice(stems))) for _ in range(600)] + ["Abcdefg"] * 900 + ["abcdefh"] * 90 + ["abcdeffh"] * 9
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "short 123 x1y", "x" * 50_000 + " " + "x" * 50_000, "x" * 49_999 + "," + "x" * 49_999]
    counts = Counter(w for t in texts for w in regex.findall("[A-Za-zÀ-ÿ]+", t.lower() if t else "") if len(w) > 6)
    counts = {w: n for w, n in counts.items() if n > 1}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and len(w) < 1000 and one_edit(v, w)] for w in counts}
    near["x" * 50_000], near["x" * 49_999] = ["x" * 49_999], ["x" * 50_000]
    form = {w: best if near[w] and counts[best := min(near[w], key=lambda v: (-counts[v], v))] >= 10 * n else None for w, n in counts.items()}
    root = lambda w: root(form[w]) if form[w] else w
    found = spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert sorted(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) == sorted(
        (w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items())
    assert form["abcdeffh"] == "abcdefh" and root("abcdeffh") == "abcdefg"
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcthe THE'sé1² \n\t日▁<s>0x4ﬁ\x00"), max_size=60), st.lists(st.integers(0, 600), max_size=12))
def test_pieces_equal_the_library(text, ids):
    codec = pieces.piece_codec(MODEL)
    assert codec.encode([text], check=True)[0].tolist() == codec.library.encode(text)
    assert codec.decode(ids) == codec.library.decode(ids)


def test_pieces_of_a_table(spark):
    texts = [(1, "Hello  world"), (1, "Hello  world"), (None, "x"), (2, None), (3, ""), (4, "日本 " * 40_000), (5, "no-blank" * 20_000)]
    found = pieces.encode_texts(spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, ids int"), MODEL).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t in texts)
    assert [r.ids for r in found if r.doc_id in (2, 3)] == [[], []]
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
