"""Rebuild conversations from messages that quote each other, as in mail and forum archives.

A line that starts with ``>`` is quoted; the number of marks is its level. Each
line is reduced to a hash of its words. A message replies to the latest earlier
one that reads like all it quotes, with the quotes in it: two conversations that
share a message stay apart where what came before differs. Where a message
quotes only parts, each quoted line is joined to the message that first wrote
it, and the one that wrote most of the outermost quotes is answered; deeper
levels count only where no outer one is found. Following the replies up gives
each conversation, whose messages are returned without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwatch.llm.text import stored

MARKS = r"^[ \t]*(?:>[ \t]*)+"


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def _lines(text: Column) -> Column:
    """Per line with words, in order: its level, a hash of its words in lower case with single blanks, and its length."""
    words = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        quote_level(line).alias("level"), F.xxhash64(words(line)).alias("hash"), F.length(words(line)).alias("size")))
    return F.filter(lines, lambda line: line["size"] > 0)


def _passage(lines: Column, least: int, most: Column | None = None) -> Column:
    """A hash of the lines from one level to another, with their levels counted from the first."""
    inside = lambda line: (line["level"] >= least) & (line["level"] <= most if most is not None else F.lit(True))
    return F.xxhash64(F.transform(F.filter(lines, inside), lambda line: F.struct((line["level"] - least).alias("level"), line["hash"].alias("hash"))))


def _whole_quotes(messages: DataFrame) -> DataFrame:
    """``id, parent`` where all that a message quotes is an earlier message, which may have quoted deeper levels than are left."""
    lines = F.col("lines")
    levels = F.array_distinct(F.transform(lines, lambda line: line["level"]))
    written = messages.select("id", "sent", F.explode(F.transform(levels, lambda level: _passage(lines, 0, level))).alias("passage"))
    quoting = messages.where(F.exists("lines", lambda line: line["level"] > 0)).select("id", "sent", _passage(lines, 1).alias("passage"))
    # One row per passage and time, so that a message that very many wrote or quote stays small.
    times = written.groupBy("passage", "sent").agg(F.min("id").alias("writer")).withColumn("asks", F.lit(False)).unionByName(
        quoting.select("passage", "sent").distinct().withColumn("asks", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("passage").orderBy("sent", F.desc("asks")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = times.withColumn("parent", F.last("writer", ignorenulls=True).over(earlier)).where("asks and parent is not null")
    return quoting.join(found.select("passage", "sent", "parent"), ["passage", "sent"]).where("parent != id").groupBy("id").agg(
        F.min_by("parent", F.struct("sent", "parent")).alias("parent"))


def link_quotes(messages: DataFrame, id_col: str, sent_col: str, text_col: str = "text") -> DataFrame:
    """Every message with ``conversation_id``, ``depth``, ``parent_id`` and its text without quotes.

    ``conversation_id`` is the message that started the conversation, ``depth``
    the number of replies from there; ordered by depth and ``sent_col``, a
    conversation reads in reply order. Of messages that read the same, a reply
    that quotes all of it belongs to the latest, and a single line to the
    earliest; at the same time, the smallest id counts. Only earlier
    messages can be replied to. A null text is empty; messages without an id or
    a time start conversations of their own. Rows that share an id are one
    message, placed by its earliest row. Columns named like the results are replaced.
    """
    source = messages.drop("conversation_id", "depth", "parent_id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    dated = stored(messages.where(F.col(id_col).isNotNull() & F.col(sent_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), _lines(text).alias("lines")), "quotes")
    whole = stored(_whole_quotes(dated), "quotes")
    lines = dated.select("id", "sent", F.explode(F.array_distinct("lines")).alias("line")).select("id", "sent", "line.*")
    writers = lines.where("level = 0").groupBy("hash").agg(F.min(F.struct("sent", "id")).alias("writer"))
    parts = (lines.where("level > 0").join(whole, "id", "left_anti").join(writers, "hash").where("writer.sent < sent and writer.id != id")
             .groupBy("id", "level", F.col("writer.id").alias("parent")).agg(F.sum("size").alias("size"))
             .groupBy("id").agg(F.max_by("parent", F.struct(-F.col("level"), "size", "parent")).alias("parent")))
    replies = whole.unionByName(parts)
    links = stored(replies.select("id", "parent", F.col("parent").alias("top"), F.lit(1).alias("depth")), "quotes")
    while True:  # each round doubles the distance covered, so long threads take few rounds
        above = links.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        further = links.join(above, "top", "left")
        links = stored(further.select("id", "parent", F.coalesce("higher", "top").alias("top"),
                                      (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                      F.col("higher").isNotNull().alias("moved")), "quotes")
        moved = links.agg(F.count_if("moved")).first()[0]
        links = links.drop("moved")
        if not moved:
            break
    own = F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n")
    links = links.select(F.col("id").alias("__id"), "parent", "top", F.col("depth").alias("__depth"))
    joined = source.withColumn(text_col, F.trim(own)).join(links, F.col(id_col) == F.col("__id"), "left")
    return joined.select(*source.columns, F.coalesce("top", F.col(id_col)).alias("conversation_id"),
                         F.coalesce("__depth", F.lit(0)).alias("depth"), F.col("parent").alias("parent_id"))
