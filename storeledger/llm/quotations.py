"""Reply order of quoted messages, found by linking quoted passages to their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import checkpointed


def _threads(replies: DataFrame) -> DataFrame:
    """Follow ``reply_to`` up to each message's first ancestor, in doubling steps."""
    steps = replies.select("conv_id", "spot", F.coalesce("reply_to", "spot").alias("up"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    steps = checkpointed(steps)
    while True:
        further = steps.select("conv_id", F.col("spot").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        longer = steps.join(further, ["conv_id", "up"])
        if not longer.where("up <> next").take(1):
            return steps.select("conv_id", "spot", F.col("up").alias("thread"), "depth")
        steps = checkpointed(longer.select("conv_id", "spot", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")))


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Remove quotations from messages and order the messages by what they reply to.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Leading ``>`` marks give a line's quote level. A quoted passage belongs to the
    first earlier message of its conversation that wrote it, whatever its case and
    spacing. A message replies to the one that most of its first-level quotes come
    from, the latest on ties. If a message quotes nothing itself, what others quote
    one level below it shows what it replied to.

    Returns ``conv_id``, ``turn``, ``role``, ``reply_to`` (a turn, or NULL), ``thread`` (the first
    message's turn), ``depth`` (replies since then), ``text`` without quotes, and ``id``,
    ``reply_to_id`` and ``thread_id``, which tell messages of the same turn apart. Messages
    ordered by thread and turn come after what they answer. NULL texts stay NULL.
    Rows of a turn that are equal in role and text are one message. Rows without conv_id or turn have no
    place in a conversation: each stays, as a thread of its own.
    """
    identity = F.xxhash64("conv_id", F.col("conv_id").isNull(), "turn", F.col("role").isNull(), "role", "text")
    messages = messages.select("conv_id", F.struct("turn", identity.alias("id")).alias("spot"), "role", "text")
    placeless = messages.where("conv_id is null or spot.turn is null")
    messages = messages.where("conv_id is not null and spot.turn is not null").distinct()
    lines = messages.select("conv_id", "spot", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select(
        "conv_id", "spot", F.length(F.regexp_replace(F.regexp_extract("line", r"^\s*(>\s?)+", 0), r"\s", "")).alias("level"),
        F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", r"^\s*(>\s?)+", "")), r"\s+", " ")).alias("passage"),
    ).where("passage <> ''").withColumn("passage", F.xxhash64("passage"))
    written = lines.where("level = 0").groupBy("conv_id", "passage").agg(F.min("spot").alias("source"))
    quoted = lines.where("level > 0").groupBy("conv_id", "spot", "level", "passage").agg(F.count("*").alias("n"))
    sources = quoted.join(written, ["conv_id", "passage"]).where("source.turn < spot.turn")
    sources = sources.groupBy("conv_id", "spot", "level", "source").agg(F.sum("n").alias("n"))
    sources = sources.groupBy("conv_id", "spot", "level").agg(F.max(F.struct("n", "source")).alias("best"))
    sources = checkpointed(sources.select("conv_id", "spot", "level", F.col("best.source").alias("source")))

    direct = sources.where("level = 1").select("conv_id", "spot", F.col("source").alias("direct"))
    deeper = sources.select("conv_id", F.col("spot").alias("by"), (F.col("level") - 1).alias("level"), F.col("source").alias("shown"))
    shown = sources.withColumnRenamed("spot", "by").join(deeper, ["conv_id", "by", "level"]).where("shown.turn < source.turn")
    shown = shown.groupBy("conv_id", F.col("source").alias("spot")).agg(F.max("shown").alias("shown"))
    replies = messages.select("conv_id", "spot").join(direct, ["conv_id", "spot"], "left").join(shown, ["conv_id", "spot"], "left")
    replies = replies.select("conv_id", "spot", F.coalesce("direct", "shown").alias("reply_to"))

    found = messages.join(replies, ["conv_id", "spot"]).join(_threads(replies), ["conv_id", "spot"])
    found = found.unionByName(placeless.selectExpr("*", "cast(null as struct<turn: bigint, id: bigint>) as reply_to", "spot as thread", "0L as depth"))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(r"^\s*>")), "\n")
    return found.select(
        "conv_id", "spot.turn", "role", F.col("reply_to.turn").alias("reply_to"), F.col("thread.turn").alias("thread"), "depth",
        F.trim(own).alias("text"), "spot.id", F.col("reply_to.id").alias("reply_to_id"), F.col("thread.id").alias("thread_id"),
    )
