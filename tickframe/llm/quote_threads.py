"""Conversations without quotations: quoted passages are linked to the messages they come from.

Replies by mail and in forums repeat what they answer behind ``>`` signs, often
wrapped anew.  Each quoted line, and each quoted passage as a whole, is looked up
among the lines and passages that earlier messages of the conversation had at a
lower quote level.  What is found there can go; the messages then form threads, in the order
of their replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.components import connected_components
from tickframe.llm.shared import saved


def reply_order(turns: list[int | None], replies: list[int | None]) -> list[int]:
    """Positions of the messages so that each is followed by its replies, with all that answers them, before the next one."""
    answers, starts, seen = {}, [], set()
    for k in sorted(range(len(turns)), key=lambda k: (turns[k] is not None, turns[k] or 0), reverse=True):
        (starts if replies[k] is None else answers.setdefault(replies[k], [])).append(k)
    out = []
    while starts:
        k = starts.pop()
        out.append(k)
        # Rows that repeat a turn stand together, and the answers follow the last of them.
        if not (starts and turns[starts[-1]] == turns[k]) and turns[k] not in seen:
            seen.add(turns[k])
            starts += answers.get(turns[k], [])
    return out


def unquoted_threads(messages: DataFrame) -> DataFrame:
    """``(conv_id, thread, messages, formatted)``: the threads of ``messages(conv_id, turn, role, text)``, one row each.

    ``messages`` has ``(turn, role, reply_to, quoted_lines, linked_lines, text)`` for every message, each followed by its
    replies.  ``text`` is without the quoted lines of known origin, trimmed at both ends; other lines
    behind ``>`` stay, such as prompts and quotations from elsewhere.  ``reply_to`` is the turn
    answered: the latest of the messages that first wrote a line quoted here at the lowest quote level
    with a known origin; NULL without one.  ``thread`` is the turn that the chain of replies
    began with.  ``formatted`` has each role on a line of its own before the text, and a blank line between messages.

    A passage is a run of lines at one quote level without a blank one.  Lines and passages are compared without
    quote signs, outer white space and case, with runs of white space as one space.  Only earlier turns are
    linked; rows that repeat a turn are linked alike.  Rows with a NULL conv_id or turn are threads of their own, and a NULL text is empty.
    """
    rows = saved(messages.select("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()), "messages")
    line = F.col("line")
    signs = F.regexp_extract(line, r"^\s*((?:>\s?)*)", 1)
    lines = rows.select("row", "conv_id", "turn", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line")).select(
        "*", F.length(F.regexp_replace(signs, r"[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, r"^\s*(?:>\s?)*", ""), r"\s+", " "))).alias("words"))
    kind = F.when(F.col("words") != "", F.col("level")).otherwise(-1)
    order = Window.partitionBy("row").orderBy("at")
    lines = lines.withColumn("new", (kind != F.lag(kind, 1, -2).over(order)).cast("int")).withColumn("passage", F.sum("new").over(order))
    lines = saved(lines.drop("new").withColumn("hash", F.when(F.col("words") != "", F.xxhash64("words"))), "lines")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda x: x["words"]), " ")
    passages = saved(lines.where("hash is not null").groupBy("row", "conv_id", "turn", "passage", "level").agg(F.xxhash64(joined).alias("hash")), "passages")

    # What many messages repeat has one origin at each level: the first that wrote it.
    known = ["conv_id", "hash", "level", "turn"]
    origins = lines.where("hash is not null").select(known).union(passages.select(known)).groupBy("conv_id", "hash", "level").agg(F.min("turn").alias("turn"))
    origins = saved(origins.groupBy("conv_id", "hash").agg(F.collect_list(F.struct("level", "turn")).alias("origins")), "origins")
    origin = F.expr("array_min(transform(filter(origins, x -> x.level < level and x.turn < turn), x -> x.turn))")
    link = lambda quotes, name: quotes.where("level > 0 and hash is not null").join(origins, ["conv_id", "hash"]).withColumn(name, origin).where(f"{name} is not null")
    by_line = link(lines, "line_origin").select("row", "at", "line_origin")
    by_passage = link(passages, "passage_origin").select("row", "passage", "passage_origin")
    linked = saved(lines.join(by_line, ["row", "at"], "left").join(by_passage, ["row", "passage"], "left").select(
        "row", "conv_id", "turn", "at", "line", "level", "hash", F.coalesce("passage_origin", "line_origin").alias("origin")), "linked")

    found = F.col("origin").isNotNull()
    quoted = (F.col("level") > 0) & F.col("hash").isNotNull()
    nearest = F.max(F.when(found, F.struct(-F.col("level"), F.col("origin").alias("turn"))))
    replies = saved(linked.where(found).groupBy("conv_id", "turn").agg(nearest["turn"].alias("reply_to")), "replies")
    node = lambda turn: F.struct(F.col("conv_id").alias("conv_id"), F.col(turn).alias("turn"))
    threads = connected_components(replies.select(node("turn").alias("a"), node("reply_to").alias("b")))
    threads = threads.select("node.conv_id", "node.turn", F.col("component.turn").alias("thread"))
    # Blank quoted lines go with the linked ones of their message.
    bare = (F.col("level") > 0) & F.col("hash").isNull() & ~F.col("line").rlike(">>>")
    kept = F.collect_list(F.when(~found, F.struct("at", "line", bare.alias("bare"))))
    texts = linked.groupBy("row").agg(F.count_if(quoted).alias("quoted_lines"), F.count_if(found).alias("linked_lines"), F.array_sort(kept).alias("kept"))
    own = F.filter("kept", lambda x: ~(x["bare"] & (F.col("linked_lines") == F.col("quoted_lines")) & (F.col("linked_lines") > 0)))
    texts = texts.select("row", "quoted_lines", "linked_lines", F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", "").alias("text"))

    message = F.struct("turn", "role", "reply_to", "quoted_lines", "linked_lines", "text")
    alone = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.col("row"))
    whole = rows.drop("text").join(texts, "row").join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left").groupBy(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), alone.alias("alone")).agg(F.collect_list(message).alias("found"))
    ordered = whole.withColumn("places", F.udf(reply_order, "array<int>")("found.turn", "found.reply_to"))
    ordered = ordered.select("conv_id", "thread", F.transform("places", lambda k: F.col("found")[k]).alias("messages"))
    return ordered.withColumn("formatted", F.array_join(F.transform(
        "messages", lambda x: F.concat(F.coalesce(x["role"], F.lit("unknown")), F.lit("\n"), x["text"])), "\n\n"))


ship_by_value(__name__)
