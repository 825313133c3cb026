"""Find benchmark passages in a corpus with a positional inverted index.

A benchmark item is searched by its runs of consecutive words (phrases). The
index stores postings only for terms that can start an intersection: the two
rarest words of each phrase, by their count in the whole corpus. A posting has
the document, the position and the words around it. Both posting lists of a
phrase are shifted by the terms' places in it and intersected; what is left is
compared word by word. So a phrase made of common words costs no more than its
rarest word, and nothing but built-in functions touches the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwatch.llm.text import lower_ascii, stored

#: What lies between lower-case words: ASCII characters other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest phrase table that is sent to every executor, about 20 MB; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Lower-case words: digits, letters and everything beyond ASCII.

    Splitting at the gaps takes a fifth of the time of extracting every match.
    """
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP), "")


def _near(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if its counted size allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_phrases(benchmark: DataFrame, window: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, phrase``: the runs of ``window`` words of each item, or all of its words if there are fewer."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, window), " "))).alias("phrase")).distinct()


def find_phrases(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """``doc, mark, phrase, start, length, exact`` for every place where a phrase occurs.

    ``docs`` has ``doc, mark, text`` and ``phrases`` a column ``phrase`` of words
    joined by blanks. With a ``slop``, proximity matches are returned too, with
    ``exact`` false: the rarest word is in place, and each other word is at most
    ``slop`` words away from its own.
    """
    terms = phrases.select("phrase").distinct().select("phrase", F.size(F.split("phrase", " ")).alias("length"),
                                                        F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    words = docs.select("doc", "mark", words_of(F.col("text")).alias("w"))
    vocabulary = _near(stored(terms.select("term").distinct(), "phrase-index"))
    counts = words.select(F.explode("w").alias("term")).join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("phrase").orderBy("n", "place")
    anchors = stored(terms.join(counts, "term")
                     .withColumn("found", F.count("*").over(Window.partitionBy("phrase"))).where(F.col("found") == F.col("length"))
                     .withColumn("rank", F.row_number().over(rarest)).where("rank <= 2").drop("found", "n"), "phrase-index")
    reach = F.lit(anchors.agg(F.max("length")).first()[0] or 1) + slop
    first = F.greatest(F.col("pos") + 1 - reach, F.lit(1))
    postings = (words.select("doc", "mark", "w", F.posexplode("w").alias("pos", "term"))
                .join(_near(stored(anchors.select("term").distinct(), "phrase-index")), "term")
                .select("term", "doc", "mark", "pos", first.alias("first"), F.slice("w", first, 2 * reach).alias("around")))
    postings = stored(postings, "phrase-index")
    aligned = postings.join(_near(anchors), "term").withColumn("start", F.col("pos") - F.col("place"))
    key = ["phrase", "doc", "mark", "start"]
    lead = aligned.where("rank = 1").select(*key, "length", "place", "first", "around")
    second = aligned.where("rank = 2").select("phrase", "doc", "mark", F.explode(
        F.sequence(F.col("start") - slop, F.col("start") + slop)).alias("start")).distinct()
    same = F.expr("a.phrase = b.phrase and a.doc <=> b.doc and a.mark = b.mark and a.start = b.start")
    both = lead.where("length > 1").alias("a").join(second.alias("b"), same, "left_semi").unionByName(lead.where("length = 1"))
    word = lambda i: F.get(F.split("phrase", " "), i)
    at = lambda i: F.col("start") + 2 - F.col("first") + i  # where the phrase's word i lies in the words around
    exact = F.array_join(F.slice("around", F.greatest(at(F.lit(0)), F.lit(1)), F.col("length")), " ") == F.col("phrase")
    exact = exact & (at(F.lit(0)) >= 1)
    if not slop:
        return both.where(exact).select(*key, "length", F.lit(True).alias("exact"))
    close = F.forall(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.array_contains(F.slice(
        "around", F.greatest(at(i) - slop, F.lit(1)), F.greatest(F.least(at(i), F.lit(slop + 1)) + slop, F.lit(0))), word(i)))
    return both.where(exact | close).select(*key, "length", exact.alias("exact"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_hit`` (words inside a benchmark phrase), ``items`` and ``contaminated``.

    ``items`` lists the ids, as sorted strings, of the items of which a phrase
    occurs. Null texts have no words. Items without an id still mark words, but
    are not listed. Rows that share an id are judged by their own texts.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    phrases = stored(item_phrases(benchmark, window, item_col, item_text_col), "phrase-index")
    found = stored(find_phrases(source, phrases).distinct(), "phrase-index")
    before = Window.partitionBy("doc", "mark").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select("doc", "mark", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy("doc", "mark").agg(F.sum("fresh").alias("n_hit"))
    items = found.select("doc", "mark", "phrase").distinct().join(_near(phrases), "phrase").groupBy("doc", "mark").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    hits = hits.alias("h").join(items.alias("i"), F.expr("h.doc <=> i.doc and h.mark = i.mark")).select("h.*", "i.items")
    rows = source.select("doc", "mark", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return rows.alias("r").join(hits.alias("h"), F.expr("r.doc <=> h.doc and r.mark = h.mark"), "left").select(
        F.col("r.doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
