"""Conversations from messages that quote each other.

Mail-like messages repeat what they answer, each line marked with one '>' per level. The quoted
passages are hashed and looked up among the passages that other messages wrote themselves. Many
messages may have written the same passage, so neighbouring passages, all passages of a level and
those with the level they answer are looked up as well. Of the messages found, the parent is the
one that has most of the quoted text, counting what it quotes itself. Following the parents gives
conversations in reply order, without the quotes. Where nothing of the first level is found, the
reply is linked to the nearest message whose text it quotes at a deeper level.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import join_spread, written

MARK = re.compile(r"^((?:[ \t]{0,3}>)*)[ \t]?(.*)$", re.S)
PARSED = "message_id long, topic long, sent long, text string, passages array<struct<level:int,passage:long,size:int>>, clues array<struct<level:int,clue:long>>"


def quoted_lines(text: str) -> list[tuple[int, str]]:
    """(level, line without its marks) of every line; level 0 is the author's own."""
    return [(m[1].count(">"), m[2]) for m in map(MARK.match, text.split("\n"))]


def own_text(text: str) -> str:
    """The author's own lines, without the blank lines that the quotes leave at the ends."""
    return "\n".join(line for level, line in quoted_lines(text) if level == 0).strip("\n")


def _hash(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def passage_keys(text: str) -> list[tuple[int, int, int]]:
    """(level, hash, size) of the distinct passages in order; case and white space do not matter."""
    found = {}
    for level, line in quoted_lines(text):
        plain = " ".join(line.lower().split())
        if plain:
            found[level, _hash(plain.encode())] = len(plain)
    return [(level, passage, size) for (level, passage), size in found.items()]


def clues(passages: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(level, hash) of what identifies the author of a level: its passages, each two neighbours, all of them, and all with the next level's."""
    levels: dict[int, list[int]] = {}
    for level, passage, _ in passages:
        levels.setdefault(level, []).append(passage)
    found = set()
    for level, own in levels.items():
        answered = sorted(levels.get(level + 1, []))
        joined = [("two", pair) for pair in zip(own, own[1:])] + [("all", sorted(own)), ("answer", (sorted(own), answered))]
        found.update((level, passage) for passage in own)
        found.update((level, _hash(repr(x).encode())) for x in joined)
    return sorted(found)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Columns message_id, topic, sent, text -> message_id, conversation_id, parent_id, depth, text.

    Quotes are looked up within the same ``topic`` (a subject or list; null is one topic), among
    messages with a smaller ``sent``. Of messages that the quotes cannot tell apart, the first is taken.
    ``conversation_id`` is the first message's id and ``depth`` the number of replies up to it; sorting by
    (conversation_id, depth, sent) gives the conversation. Messages that quote nothing known begin
    their own. Null texts are empty. Rows without message_id or sent are returned as conversations
    of one; of rows that repeat a message_id, the smallest (sent, text) is kept.
    """
    rows = messages.select(F.col("message_id").cast("long"), F.xxhash64("topic").alias("topic"), F.col("sent").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    placed = rows.where("message_id IS NOT NULL AND sent IS NOT NULL")
    first = placed.groupBy("message_id").agg(F.min(F.struct("sent", "text", "topic")).alias("m")).select("message_id", "m.*")

    def parse(batches):
        for batch in batches:
            passages = batch["text"].map(passage_keys)
            yield pd.DataFrame({"message_id": batch["message_id"], "topic": batch["topic"], "sent": batch["sent"], "text": batch["text"].map(own_text), "passages": passages, "clues": passages.map(clues)})

    parsed = written(first.mapInPandas(parse, PARSED), "messages")
    one = parsed.select("message_id", "sent", "topic", F.explode("clues").alias("c")).select("message_id", "sent", F.col("c.level").alias("level"), F.xxhash64("topic", "c.clue").alias("key"))
    wrote = one.where("level = 0").groupBy("key").agg(F.min(F.struct("sent", "message_id")).alias("source"))
    found = join_spread(one.where("level > 0"), wrote, "key", F.col("message_id")).where("source.sent < sent").select("message_id", F.col("level").alias("up"), "source").distinct()

    # A passage at some level of the reply stands ``up`` levels higher in the message it answers.
    passages = parsed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.*")
    has = passages.select(F.xxhash64("message_id", "level", "passage").alias("key"), F.col("size").alias("match"))
    quoted = found.join(passages.where("level > 0"), "message_id").where("level >= up").withColumn("key", F.xxhash64("source.message_id", F.col("level") - F.col("up"), "passage"))
    votes = join_spread(quoted, has, "key", F.col("message_id")).groupBy("message_id", "up", "source").agg(F.sum("match").alias("votes"))
    parents = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("up"), "votes", -F.col("source.sent"), -F.col("source.message_id"), "source")).alias("best")).select("message_id", F.col("best.source.message_id").alias("parent_id"))

    # Each round doubles the distance that every message has followed its parents.
    linked = parsed.select("message_id").join(parents, "message_id", "left")
    paths = written(linked.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth")), "replies")
    while True:
        ahead = paths.where("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = join_spread(paths, ahead, "top", F.col("message_id"))
        paths = written(further.select("message_id", "parent_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "replies")
        if not paths.where("moved").limit(1).count():
            break
        paths = paths.drop("moved")
    replies = parsed.select("message_id", "text", "sent").join(paths, "message_id").select("message_id", F.col("top").alias("conversation_id"), "parent_id", "depth", "sent", "text")
    alone = rows.where("message_id IS NULL OR sent IS NULL").select("message_id", F.col("message_id").alias("conversation_id"), F.lit(None).cast("long").alias("parent_id"), F.lit(0).alias("depth"), "sent", "text")
    return replies.union(alone)
