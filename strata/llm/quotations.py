"""Conversations rebuilt from messages that quote each other.

Mail and forum replies carry the text that they answer as quoted lines, marked
with one ``>`` per level.  Here the marks are parsed into levels, the text of
each level is normalised and hashed, and the hashes are joined to the messages
that wrote these texts.  Following the links to their start gives the
conversation and the place of every message in it; the quotes are dropped.

A reply that quotes all levels of its parent is linked by all of them, so equal
short answers are told apart by what they answer.  A reply whose quotation was
cut off is linked by all the levels that it still holds; where that fails too,
the text of one level decides.  Of several messages with the same text the latest
one before the reply counts.  Ids are cut into ranges for that, and each range
takes over the last message of the ranges before it, so a text that very many
messages share is spread over tasks and links each reply once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.scratch import stored

_QUOTED = r"^[ \t]*>[> \t]*"
#: The line that mail programs put above a quotation, directly or before a blank line.
_INTRODUCTION = r"^(?:On .{4,} wrote|.{4,} (?:schrieb|écrit|escribió)) ?:[ \t]*$"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTED, 0), "[^>]", ""))


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_levels(lines: str) -> Column:
    """The lines in an array column as (level, line), without marks and without
    the introductions of quotations."""

    def written(line: Column, at: Column) -> Column:
        after, further = (F.coalesce(F.get(lines, at + k), F.lit("")) for k in (1, 2))
        quotes = after.rlike(_QUOTED) | (~after.rlike(r"\S") & further.rlike(_QUOTED))
        return ~(line.rlike(_INTRODUCTION) & quotes)

    return F.transform(F.filter(lines, written), lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _QUOTED, "").alias("line")))


def _parsed(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``message_id``, the ``text`` written in each message, and ``levels``: the
    (level, hash) of every level that has text, the lowest first."""
    raw = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\r?\n")
    lines = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("message_id"), raw.alias("raw")).select("message_id", parse_levels("raw").alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    placed = F.transform(F.filter("lines", lambda x: x["line"].rlike(r"\S")), lambda x, at: F.struct(x["level"], at.alias("at"), x["line"]))
    ordered = lines.select("message_id", F.trim(own).alias("text"), F.sort_array(placed).alias("lines"))
    is_first = lambda x, at: (at == 0) | (F.get("lines", at - 1)["level"] != x["level"])
    starts = F.filter(F.transform("lines", lambda x, at: F.when(is_first(x, at), at)), lambda at: at.isNotNull())
    ordered = ordered.withColumn("starts", starts)

    def hashed(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("lines"))
        text = F.array_join(F.transform(F.slice("lines", start + 1, end - start), lambda x: x["line"]), "\n")
        return F.struct(F.get("lines", start)["level"].alias("level"), F.xxhash64(_normalised(text)).alias("hash"))

    return stored(ordered.select("message_id", "text", F.transform("starts", hashed).alias("levels")), "parsed_messages")


def _from(levels: Column, place: Column) -> Column:
    """The levels from a place (1 for the first) on, counted from there."""
    rest = F.slice(levels, place, F.size(levels))
    return F.transform(rest, lambda x: F.struct((x["level"] - F.get(levels, place - 1)["level"]).alias("level"), x["hash"].alias("hash")))


def _latest_writers(asked: DataFrame, texts: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``asked`` with ``origin``, the latest earlier message of
    ``texts`` with the same keys, where there is one."""
    ranges = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = texts.agg(F.min("message_id"), F.max("message_id")).first()
    part = F.width_bucket(F.col("message_id").cast("double"), F.lit(float(low or 0)), F.lit(float(high or 0) + 1), F.lit(ranges))
    rows = asked.withColumn("writer", F.lit(None).cast("long")).unionByName(texts.select("message_id", *keys, F.col("message_id").alias("writer")), allowMissingColumns=True)
    rows = stored(rows.withColumn("part", part), "writers_and_quotes")
    ends = rows.groupBy(*keys, "part").agg(F.max("writer").alias("last"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(ends.select(*keys, "part", F.max("last").over(before).alias("carried")), "carried_writers")
    # A message that both asks and writes asks first, so it never finds itself.
    so_far = Window.partitionBy(*keys, "part").orderBy("message_id", F.col("writer").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("near", F.max("writer").over(so_far)).where("writer IS NULL").join(carried, [*keys, "part"])
    return found.withColumn("origin", F.coalesce("near", "carried")).where("origin IS NOT NULL").select(*asked.columns, "origin")


def _nearest_origins(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` for the rows (message_id, place, quote)
    of which a text is known, by the smallest place of each message."""
    quotes = stored(quotes.withColumn("hash", F.xxhash64("quote")), "quotes")
    whole = _latest_writers(quotes.select("message_id", "place", "hash"), written.select("message_id", F.xxhash64("levels").alias("hash")), "hash")
    found = stored(whole.select("message_id", "place", F.lit(0).alias("missed"), "origin"), "whole_quotes")

    # The beginning of a text is hashed only at the depths at which a quotation of it ends.
    depths = F.array_distinct(F.array(F.size("quote"), F.lit(1)))
    beginning = lambda levels: F.xxhash64(F.slice(levels, F.lit(1), F.col("depth")))
    cut = quotes.join(found, ["message_id", "place"], "left_anti").select("message_id", "place", "quote", F.explode(depths).alias("depth"))
    cut = stored(cut.select("message_id", "place", "depth", (F.size("quote") - F.col("depth")).alias("missed"), F.get("quote", F.lit(0))["hash"].alias("text"), beginning("quote").alias("hash")), "cut_quotes")
    if not cut.isEmpty():
        begun = written.withColumn("text", F.get("levels", F.lit(0))["hash"]).join(cut.select("text", "depth").distinct(), "text").where(F.size("levels") >= F.col("depth"))
        begun = begun.select("message_id", "depth", beginning("levels").alias("hash"))
        # 1 more than the levels missed, so that a whole text goes first.
        partly = _latest_writers(cut.drop("text"), begun, "depth", "hash").select("message_id", "place", F.col("missed") + 1, "origin")
        found = found.union(partly)
    return found.groupBy("message_id").agg(F.min(F.struct("place", "missed", "origin"))["origin"].alias("parent_id"))


def _links(parsed: DataFrame) -> DataFrame:
    own = F.get("levels", F.lit(0))["level"] == 0
    written = parsed.where(own).select("message_id", "levels")
    quoting = parsed.select("message_id", "levels", F.when(own, 2).otherwise(1).alias("place")).where("size(levels) >= place")
    near = stored(_nearest_origins(quoting.select("message_id", "place", _from(F.col("levels"), F.col("place")).alias("quote")), written), "near_links")
    further = quoting.where("size(levels) > place").join(near, "message_id", "left_anti")
    if further.isEmpty():
        return near
    further = further.select("message_id", "levels", F.explode(F.sequence(F.col("place") + 1, F.size("levels"))).alias("place"))
    return near.union(_nearest_origins(further.select("message_id", "place", _from(F.col("levels"), F.col("place")).alias("quote")), written))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one.

    Ids are numbers that grow with time: a message is linked only to one with a
    smaller id.  The nearest quoted level that a message wrote counts; of several
    messages with the same text the latest one does.
    """
    return _links(_parsed(messages, id_col, text_col))


def rebuild_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Every message with its conversation and without its quotes.

    Returns ``conversation_id`` (the id of the first message), ``turn`` (replies
    between it and this one), ``message_id``, ``parent_id`` (NULL for the first
    message) and ``text`` (the lines written in this message).  Ordering by the
    first three columns reads each conversation in reply order.  A message that
    quotes nothing known starts a conversation; a NULL text becomes an empty
    one; rows without an id are left out; repeated ids share their links.
    """
    parsed = _parsed(messages, id_col, text_col)
    links = stored(_links(parsed), "reply_links")
    reached = moving = links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("turn"))
    settled: list[DataFrame] = []
    while True:
        further = reached.select(F.col("message_id").alias("via"), F.col("root").alias("next"), F.col("turn").alias("more"))
        jumped = moving.join(further, moving["root"] == further["via"], "left")
        jumped = jumped.select("message_id", F.coalesce("next", "root").alias("root"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("next").isNotNull().alias("moved"))
        jumped = stored(jumped, "reply_paths")
        moving = jumped.where("moved").drop("moved")
        settled.append(jumped.where("NOT moved").drop("moved"))
        reached = reduce(DataFrame.unionByName, settled, moving)
        if moving.isEmpty():
            break
    placed = stored(reached.join(links, "message_id"), "replies")
    return parsed.select("message_id", "text").join(placed, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"), "message_id", "parent_id", "text"
    )
