"""Every stage of the corpus pipeline over whole tables: what it keeps, and that its decisions take effect."""

from collections import defaultdict

import corpus_pipeline
from tillwatch.llm import near_dedup, queries


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_act_on_their_decisions(spark, odd):
    docs = queries.table(spark, odd, "documents")
    good = corpus_pipeline.keep_good(spark, docs, odd)
    assert good.columns == docs.columns and ids(good) == ids(queries.quality_scores(spark, odd).where("predicted = 1"))

    cleaned = corpus_pipeline.drop_boilerplate(spark, docs, odd)
    changed = queries.repeated_line_removal(spark, odd)
    assert cleaned.dtypes == docs.dtypes and cleaned.where("n_chars != length(text)").count() == 0
    assert sorted(map(tuple, cleaned.selectExpr("doc_id", "sha2(text, 256)").collect())) == sorted(map(tuple, changed.select("doc_id", "kept_sha256").collect()))

    single = corpus_pipeline.keep_one_of_each(spark, docs, odd)
    assert single.columns == docs.columns and ids(single) == ids(near_dedup.near_duplicates(docs).where("kept"))

    unseen = corpus_pipeline.drop_contaminated(spark, docs, odd)
    assert unseen.columns == docs.columns and ids(unseen) == ids(queries.benchmark_contamination(spark, odd).where("not contaminated"))


def test_the_last_stage_fills_sequences_without_gaps(spark, odd):
    docs = queries.table(spark, odd, "documents")
    sequences = defaultdict(list)
    packed = corpus_pipeline.pack_sequences(spark, docs, odd).select("doc_id", "sequence_id", "offset", "length").collect()
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {row.doc_id for row in packed} == set(ids(docs))
    for pieces in map(sorted, sequences.values()):
        ends = [0, *(offset + length for offset, length in pieces)]
        assert [offset for offset, _ in pieces] == ends[:-1] and ends[-1] <= 2048
