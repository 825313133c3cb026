"""Corpus operators on small texts made up for the test: nulls, empty texts, ties, repeated rows, clashing columns, empty tables."""

import os
import tracemalloc

import numpy as np
import pandas as pd
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pyspark.sql import functions as F

import corpus_pipeline
from tillwatch.llm import (class_model, components, decontamination, exact_search, line_dedup, near_dedup, packing, quality,
                           quote_linking, substring_dedup, token_counts)
from tillwatch.llm.text import hashed_words

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
NOTICE = "All rights reserved by the made-up company, 2020."
ROWS = [(1, LONG), (2, LONG), (3, LONG.replace("w30", "other")), (4, None), (5, ""), (6, f"one\n {NOTICE}\ntwo"), (6, f"one\n {NOTICE}\ntwo"),
        (7, f"{NOTICE.upper()}\n"), (8, f"{NOTICE}\nw1 w2"), (None, NOTICE), (9, "é ü 日本 \t\x0b x"), (10, "w3 " * 3000), (11, "tiny"), (12, "tiny")]


def table(spark, rows=ROWS):
    return spark.createDataFrame([(*row, "x", 5, 0.5) for row in rows],
                                 "doc_id long, text string, n_lines string, block long, score double")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_a_long_text_is_hashed_in_bounded_memory():
    text = b"Longword " * 5_500_000 + b"x" * 600_000
    tracemalloc.start()
    words, counts = hashed_words([text, b"longword"], lower=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [5_500_001, 1] and len(np.unique(words)) == 2 and words[0] == words[-1]
    assert peak < 500_000_000


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash(np.unique(keys)).slots(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_repeated_lines_stay_in_the_largest_id(spark):
    cleaned = line_dedup.drop_repeated_lines(table(spark))
    got = {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in cleaned.where("doc_id in (4, 5, 6, 7, 8) or doc_id is null").collect()}
    assert got == {(4, 1, 0, ""), (5, 1, 0, ""), (6, 3, 1, "one\ntwo"), (7, 2, 1, ""), (8, 2, 0, f"{NOTICE}\nw1 w2"), (None, 1, 1, "")}
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_near_duplicates(spark):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_dedup.near_duplicates(table(spark), words=4).where("doc_id is not null").collect()}
    assert got[1] == (1, True) and got[2] == (1, False) and got[3] == (1, False)
    assert got[4] == (4, True) and got[5] == (5, True) and got[12] == (11, False)
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_sketches_keep_pairs_at_the_least_similarity():
    random = np.random.default_rng(1)
    found = {0.8: 0, 0.5: 0}
    for size in (10, 60, 400, 5000):
        for similarity in found:
            for _ in range(50):
                union, shared = random.integers(0, 2 ** 64, size, dtype=np.uint64), int(np.ceil(similarity * size))
                half = (size + shared) // 2
                sets = [np.sort(union[:half]), np.sort(np.concatenate([union[:shared], union[half:]]))]
                tile = pd.DataFrame({"doc": [1, 2], "grp": [1, 2], "n_shingles": [len(s) for s in sets], "band": 7,
                                     "sketch": [near_dedup.sketch(s) for s in sets], "bands": [np.array([7])] * 2})
                found[similarity] += len(near_dedup._across(80)(tile))
    assert found == {0.8: 200, 0.5: 0}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(901, 900)], "a long, b long"))
    got = dict(map(tuple, components.connected_components(edges).collect()))
    assert got == {i: 0 for i in range(200)} | {900: 900, 901: 900}


def test_passages_of_earlier_documents_go(spark):
    got = rows(substring_dedup.drop_repeated_passages(table(spark)).where("doc_id < 6"), "doc_id", "n_words", "n_removed", "text")
    assert got == [(1, 60, 0, LONG), (2, 60, 60, ""), (3, 60, 59, "other"), (4, 0, 0, ""), (5, 0, 0, "")]
    assert substring_dedup.drop_repeated_passages(table(spark, [])).count() == 0


def test_windows_that_share_a_half_have_labels_of_their_own():
    text = " ".join(f"same w{i}" for i in range(400_000)).encode()
    label = substring_dedup.windows([text], 2)[3]
    assert len(np.unique(label)) == len(label) == 799_999


def test_words_lie_between_gaps(spark):
    texts = ["", " ", "One", "--Two  three!", "\x00a\x7fb\n", "É1 日本,Z_z", "...", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", decontamination.words_of(F.col("text")).alias("w")).collect()
    assert {r.i: r.w for r in got} == {0: [], 1: [], 2: ["one"], 3: ["two", "three"], 4: ["a", "b"], 5: ["É1", "日本", "z", "z"], 6: [], 7: []}


def test_benchmark_phrases(spark):
    items = spark.createDataFrame([(1, " ".join(WORDS[20:32])), (1, " ".join(WORDS[20:32])), (2, "Tiny!"), (3, None), (4, "absent word")],
                                  "item_id long, text string")
    found = decontamination.contamination(table(spark), items)
    assert rows(found.where("contaminated"), "doc_id", "n_words", "n_hit", "items") == [
        (1, 60, 12, ["1"]), (11, 1, 1, ["2"]), (12, 1, 1, ["2"]), (2, 60, 12, ["1"]), (3, 60, 10, ["1"])]
    assert found.count() == len(ROWS)
    docs = table(spark, [(1, "a b x c d"), (2, "a b c d"), (3, "d c b a")]).select(F.col("doc_id").alias("doc"), F.lit(0).alias("mark"), "text")
    near = decontamination.find_phrases(docs, spark.createDataFrame([("a b c d",)], "phrase string"), slop=1)
    assert rows(near, "doc", "exact") == [(1, False), (2, True)]


def test_benchmark_phrases_in_documents_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, "two words")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(None, "here two words lie"), (None, "clean"), (1, "two words"), (2, "words two")])
    found = decontamination.contamination(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet")))
    assert rows(found, "doc_id", "n_words", "contaminated") == [(1, 2, True), (2, 2, False), (None, 1, False), (None, 4, True)]
    assert rows(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)), "doc_id", "text") == [(2, "words two"), (None, "clean")]


def test_highest_products(spark):
    vectors = [(i, [float(i % 5), 1.0]) for i in range(0, 60)] + [(60, None), (80, [float("nan"), 1.0]), (100, [None, 1.0])]
    data = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = rows(exact_search.top_products(data, F.col("vec_id") % 20 == 0, k=3), "query_id", "rank", "vec_id", "score")
    assert got == sorted(((q, r + 1, v, 4096) for q in (0, 20, 40) for r, v in enumerate([v for v in (0, 1, 2, 3) if v != q][:3])), key=str)
    assert exact_search.top_products(data.where("false"), F.lit(True)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcthe THE'sé1² \n\t日<|>endoftext"), max_size=60))
def test_tokens_equal_the_library(text):
    spec = tokenizer(token_counts.TOKENIZER)
    assert token_counts.token_counter(spec).count(text) == len(Tokenizer.from_file(spec).encode(text, add_special_tokens=False).ids)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_packing_plan_places_every_piece_once(lengths):
    plan = packing.plan_rows(np.bincount(lengths, minlength=101).astype(np.int64))
    filled = {}
    for length, first, end, each, row, offset in plan.itertuples(index=False):
        for rank in range(end - first):
            filled.setdefault(row + rank // each, []).append((offset + rank % each * length, length))
    assert sorted(length for row in filled.values() for _, length in row) == sorted(lengths)
    for row in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(row))]
        assert [offset for offset, _ in sorted(row)] == ends[:-1] and ends[-1] <= 100


def test_packed_pieces_give_back_the_tokens(spark):
    file = tokenizer(packing.TOKENIZER)
    packed = packing.pack(packing.token_pieces(table(spark), file)).orderBy("piece").collect()
    expected = sorted([*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 0] for _, text in ROWS if _ != 6)
    texts = {}
    for row in packed:
        texts.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert sorted(ids for doc, ids in texts.items() if doc != 6) == expected


def test_class_model_beats_single_words(spark):
    texts = [(i, " ".join(["red fish swims", "blue bird flies"][i % 2] for _ in range(5))) for i in range(40)] + [(90, None), (91, "unknown")]
    model = class_model.train_classes(table(spark, texts[:40]))
    got = {r.doc_id: r for r in class_model.score_texts(table(spark, texts), model).collect()}
    assert got[0].score > got[0].base_score and got[90].n_tokens == 1 and got[91].n_known == 1
    assert class_model.score_texts(table(spark, []), model).count() == 0


def test_class_model_uses_the_word_before(spark):
    texts = [(i, ["k k k near lamp", "far door"][i % 2]) for i in range(40)]
    model = class_model.train_classes(table(spark, texts), context_words=2)
    got = {r.doc_id: r.score for r in class_model.score_texts(table(spark, [(1, "near lamp"), (2, "near door")]), model).collect()}
    assert got[1] > got[2] + 0.5  # "near" is no context word, but what follows it depends on it


def test_quality_on_unseen_texts(spark):
    made = lambda i: " ".join(WORDS[(i * 7 + j) % 60] + ("%%%" if i % 2 else "") for j in range(30))
    docs = table(spark, [(i, made(i)) for i in range(80)] + [(90, None)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    score = quality.train_quality(docs, labels).score(F.col("text"))
    got = dict(map(tuple, docs.select("doc_id", score).collect()))
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(60, 80)) and 0 <= got[90] <= 1
    assert quality.train_quality(docs, labels.where("false")).score(F.col("text")) is not None


def test_replies_are_linked_through_quotes(spark):
    mails = [("a", 1, "Hello there\nHow are you?"), ("b", 2, "> How are  you?\nFine."), ("c", 3, ">> how are you?\n> Fine.\nGood!"),
             ("d", 4, "> never written\nNo parent"), ("e", 5, None)]
    linked = quote_linking.link_quotes(spark.createDataFrame(mails, "id string, sent int, text string"), "id", "sent")
    assert rows(linked, "id", "conversation_id", "depth", "parent_id", "text") == [
        ("a", "a", 0, None, mails[0][2]), ("b", "a", 1, "a", "Fine."), ("c", "a", 2, "b", "Good!"), ("d", "d", 0, None, "No parent"), ("e", "e", 0, None, "")]


def test_conversations_that_share_a_message_stay_apart(spark):
    # Made-up mails.
    mails = [("a", 1, "Hello"), ("b", 2, "> Hello\nYes"), ("c", 3, "Hello"), ("d", 4, "> Hello\nYes"), ("e", 5, "> > Hello\n> Yes\nGood"),
             ("p", 1, "One"), ("q", 1, "Two"), ("r", 2, "> One\nok"), ("s", 2, "> Two\nok"), ("t", 3, "> > Two\n> ok\nbye"), ("u", 4, "> > ok\n> bye\nend")]
    linked = quote_linking.link_quotes(spark.createDataFrame(mails, "id string, sent int, text string"), "id", "sent")
    assert dict(rows(linked.where("parent_id is not null"), "id", "parent_id")) == {
        "b": "a", "d": "c", "e": "d", "r": "p", "s": "q", "t": "s", "u": "t"}
