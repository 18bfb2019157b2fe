"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.session import work_dir

_MARKS = r"^[ \t]*(?:>[ \t]?)+"
_INTRODUCTION = r"^.{0,200}(?:wrote|writes|schrieb|escribió|a écrit)[ \t]*:[ \t]*$"
_UNEVEN_BLANKS = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"


def quoted_lines(text: Column) -> Column:
    """Every line of a message as (level, line): how many quote marks it had, and what follows them."""
    marked = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        line.alias("whole"), F.when(F.contains(line, F.lit(">")), F.regexp_extract(line, _MARKS, 0)).otherwise("").alias("marks")))
    return F.transform(marked, lambda l: F.struct(
        (F.length(l["marks"]) - F.length(F.replace(l["marks"], F.lit(">")))).alias("level"),
        F.substr(l["whole"], F.length(l["marks"]) + 1).alias("line")))


def normalised(text: Column) -> Column:
    """A text as quotations keep it: lower case, single blanks."""
    return F.regexp_replace(F.lower(text), _UNEVEN_BLANKS, " ")


def _introduces(line: Column) -> Column:
    """Whether a lower-case line announces a quotation, as in "they wrote:"."""
    return F.contains(line, F.lit(":")) & F.rlike(line, F.lit(_INTRODUCTION))


def link_quotations(messages: DataFrame, key: str = "message_id", scope: str = "channel", order: str = "sent",
                    text: str = "text") -> DataFrame:
    """Link messages to those they quote and order the conversations that this gives.

    A message's own text is what it has outside quote marks and outside the line that introduces
    a quotation.  What it quotes once is looked up in normal form among the own texts of earlier
    messages of the same ``scope`` (a list, a folder, a channel), whole and line by line.  The
    message replies to the one that agrees in most quote levels below as well, then to one quoted
    whole, then to the one with most of the lines, where rare lines count more, and then to the
    latest.  Deeper levels are linked in the same way and returned as ``quotes``.

    Returns ``key``, scope, ``order``, own_text, parent_id (null: it replies to nothing known),
    conversation_id (the message that its chain of parents begins with), depth (0 there) and
    quotes (level and message, by level), ranged by conversation, depth and ``order``.

    A null text is empty.  Rows with a null key, scope or order keep their text but are linked
    with nothing.  Rows that repeat a key are all returned and have their links in common; where
    such rows quote in a circle, those that lead into it begin conversations of their own.
    """
    work_dir(messages.sparkSession)
    rows = messages.select(F.col(key).alias("id"), F.col(scope).alias("scope"), F.col(order).alias("at"), F.col(text).alias("text"))
    # texts stay where they are: only hashes are dealt out to find the quoted messages
    keys = _keys(rows.where("id is not null and scope is not null and at is not null"))
    found = (_originals(keys).groupBy("id", "level", "original").agg(F.max("rank").alias("rank"), F.sum("votes").alias("votes"))
             .groupBy("id", "level").agg(F.max(F.struct("rank", "votes", "original")).alias("best"))
             .select("id", "level", F.col("best.original.id").alias("original")))
    quotes = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("level", F.col("original").alias("message")))).alias("quotes"))
    linked = quotes.withColumn("parent_id", F.get(F.filter("quotes", lambda q: q["level"] == 1), F.lit(0))["message"]).checkpoint()
    links = linked.join(_roots(linked.where("parent_id is not null").select("id", "parent_id")), "id", "left")
    own = F.filter(quoted_lines(F.col("text")), lambda l: (l["level"] == 0) & ~_introduces(F.lower(l["line"])))
    own_text = F.trim(F.array_join(F.transform(own, lambda l: l["line"]), "\n"), F.lit("\n"))
    return (rows.select("id", "scope", "at", own_text.alias("own_text")).join(links, "id", "left")
            .select(F.col("id").alias(key), F.col("scope").alias(scope), F.col("at").alias(order), "own_text", "parent_id",
                    F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.coalesce("quotes", F.array().cast(linked.schema["quotes"].dataType)).alias("quotes"))
            .orderBy("conversation_id", "depth", order, key))


def _keys(rows: DataFrame) -> DataFrame:
    """Hashes of each level's whole passage and single lines, alone and with the levels below.

    ``rank`` is twice the number of levels below that are part of the hash, and one more for a
    whole passage.  Lines are taken with one level below at most.
    """
    def once(column: Column) -> Column:  # a generated column is computed once, not wherever it is used
        return F.explode(F.array(column))

    def key(level: Column, rank: Column, *parts: Column) -> Column:
        return F.struct(level.alias("level"), rank.cast("int").alias("rank"), F.xxhash64("scope", rank.cast("int"), *parts).alias("hash"),
                        F.hash("scope", rank.cast("int"), *parts).alias("check"))

    trimmed = F.transform(quoted_lines(normalised(F.col("text"))), lambda l: F.struct(l["level"].alias("level"), F.trim(l["line"]).alias("line")))
    lines = F.filter(trimmed, lambda l: (F.length(l["line"]) > 0) & ~_introduces(l["line"]))
    passages = F.transform(F.array_sort(F.array_distinct(F.col("lines.level"))), lambda level: F.struct(
        level.alias("level"), F.xxhash64(F.transform(F.filter("lines", lambda l: l["level"] == level), lambda l: l["line"])).alias("hash")))
    count = F.size("passages")
    whole = F.flatten(F.transform(F.sequence(F.lit(1), count), lambda at: F.transform(F.sequence(F.lit(0), count - at), lambda below: key(
        F.element_at("passages", at)["level"], 2 * below + 1, F.slice(F.col("passages.hash"), at, below + 1)))))
    alone = F.transform("lines", lambda l: key(l["level"], F.lit(0), l["line"]))
    with_next = F.transform(F.filter("lines", lambda l: l["level"] < F.element_at("passages", -1)["level"]), lambda l: key(
        l["level"], F.lit(2), l["line"], F.get(F.filter("passages", lambda p: p["level"] > l["level"]), F.lit(0))["hash"]))
    return (rows.select("id", "at", "scope", once(lines).alias("lines")).where(F.size("lines") > 0)
            .select("id", "at", "scope", "lines", once(passages).alias("passages"))
            .select("id", "at", F.explode(F.concat(whole, alone, with_next)).alias("k")).select("id", "at", "k.*"))


def _originals(keys: DataFrame) -> DataFrame:
    """Earlier messages that have what a message quotes: id, level, rank, votes, original (at, id).

    Of all that have the same, the latest counts, and for single lines also the first.
    """
    place, same = F.struct("at", "id"), ["hash", "check"]
    own, quoted = keys.where("level = 0"), keys.where("level > 0")
    known = own.groupBy(*same).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    met = quoted.join(known, same).where(F.col("first") < place).checkpoint()
    columns = ["id", "at", "level", "rank", "first", "last", "n"]
    # where some of them came later than the quotation, those before it are found in order of time;
    # ranges of that order keep a line that very many messages have out of a single task
    later = met.where(F.col("last") >= place).drop("first", "last", "n")
    mixed = (later.union(own.join(later.select(*same).distinct(), same, "left_semi").select(later.columns))
             .repartitionByRange("hash", "check", "at", "id").withColumn("_range", F.spark_partition_id()).checkpoint())
    original = F.when(F.col("level") == 0, place)
    ranges = mixed.groupBy(*same, "_range").agg(F.min(original).alias("first"), F.max(original).alias("last"), F.count(original).alias("n"))
    before = Window.partitionBy(*same).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*same, "_range", F.min("first").over(before).alias("_first"), F.max("last").over(before).alias("_last"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"))
    # a message's own text comes after what it quotes
    within = (Window.partitionBy(*same, "_range").orderBy("at", "id", F.col("level") == 0)
              .rowsBetween(Window.unboundedPreceding, -1))
    settled = (mixed.withColumns({"first": F.min(original).over(within), "last": F.max(original).over(within), "n": F.count(original).over(within)})
               .where("level > 0").join(ranges, [*same, "_range"])
               .withColumns({"first": F.coalesce("_first", "first"), "last": F.coalesce("last", "_last"), "n": F.col("n") + F.col("_n")}))
    single = F.col("rank") % 2 == 0
    votes = F.when(single, F.greatest(F.lit(1), F.floor(F.lit(10**6) / F.col("n")))).otherwise(0)
    return (met.where(F.col("last") < place).select(columns).union(settled.select(columns))
            .select("id", "level", "rank", votes.alias("votes"),
                    F.explode(F.when(single, F.array_distinct(F.array("first", "last"))).otherwise(F.array("last"))).alias("original"))
            .where("original is not null and original.id != id"))


def _roots(parents: DataFrame) -> DataFrame:
    """First message and depth of every reply, by doubling the distance each looks back.

    Replies that have reached their first message are not joined again.  The longest chain has as
    many links as there are replies, which bounds the number of doublings; a reply that still moves
    after them leads into a circle and is left out.
    """
    moving = parents.select("id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")).checkpoint()
    settled = moving.where("false")
    for _ in range(moving.count().bit_length() + 1):
        known = settled.withColumn("open", F.lit(False)).union(moving.withColumn("open", F.lit(True)))
        back = known.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "open")
        step = (moving.join(back, "root", "left")
                .select("id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                        F.coalesce("open", F.lit(False)).alias("open")).checkpoint())
        settled = settled.union(step.where("not open").drop("open"))
        moving = step.where("open").drop("open")
        if moving.isEmpty():
            break
    return settled
