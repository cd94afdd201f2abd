"""Rebuild conversations from messages that quote each other.

Lines that start with `>` are quotations, nested ones with a `>` for each
level.  Who is answered follows from the quoted words alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proplake.llm.tables import kept

LINES = r"""transform(split(text, '\n', -1), line -> struct(
    length(replace(regexp_extract(line, '^(?:> ?)+', 0), ' ', '')) as level,
    regexp_replace(line, '^(?:> ?)+', '') as line))"""


def _passage(level: str) -> Column:
    """A hash of the lines of one level, without regard to case, breaks and spacing; null if there are none."""
    joined = F.expr(f"array_join(transform(filter(lines, x -> x.level = {level}), x -> x.line), ' ')")
    plain = F.trim(F.regexp_replace(F.lower(joined), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain, F.length(plain)))


def conversations(messages: DataFrame, span: int = 1_000_000) -> DataFrame:
    """(conversation_id, position, message_id, reply_to, level, text) for `messages` (message_id, text).

    A message answers the latest earlier one, by message_id, whose own words
    are those that it quotes at the first level.  conversation_id is the first
    message of the thread; position counts its messages from 0, each answer
    after what it answers and before later answers to that.  text has no
    quotations.  Null texts and quotations of unknown words answer nothing.
    Rows without message_id are left out and repeated ids count once.  `span`
    ids at a time are searched together, so that no task has to sort all
    messages with the same words.
    """
    parsed = (
        messages.select(F.col("message_id").cast("bigint"), F.col("text").cast("string"))
        .where("message_id is not null")
        .groupBy("message_id")
        .agg(F.max("text").alias("text"))
        .withColumn("lines", F.expr(LINES))
        .select(
            "message_id",
            F.expr(r"trim(BOTH '\n' FROM array_join(transform(filter(lines, x -> x.level = 0), x -> x.line), '\n'))").alias("text"),
            _passage("0").alias("said"),
            _passage("1").alias("quoted"),
        )
    )
    parsed = kept(parsed)
    part = F.floor(F.col("message_id") / span).alias("part")
    said = parsed.where("said is not null").select(F.col("said").alias("words"), part, "message_id", F.col("message_id").alias("source"))
    quoted = parsed.where("quoted is not null").select(F.col("quoted").alias("words"), part, "message_id", F.lit(None).cast("bigint").alias("source"))
    before = Window.partitionBy("words", "part").orderBy("message_id", F.col("source").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    near = said.union(quoted).withColumn("found", F.max("source").over(before)).where("source is null")
    parts = said.groupBy("words", "part").agg(F.max("source").alias("last")).union(
        quoted.select("words", "part", F.lit(None).cast("bigint")).distinct()
    ).groupBy("words", "part").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("words").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.max("last").over(earlier)).drop("last")
    answers = near.join(parts, ["words", "part"]).select("message_id", F.coalesce("found", "earlier").alias("reply_to"))
    threads = parsed.drop("said", "quoted").join(answers, "message_id", "left")

    # Each turn doubles the length of the known path towards the first message.
    paths = kept(threads.select("message_id", F.col("reply_to").alias("up"), F.array("message_id").alias("path")))
    while paths.where("up is not null").limit(1).count():
        above = paths.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("path").alias("start"))
        longer = paths.where("up is not null").join(above, "up").select("message_id", F.col("next").alias("up"), F.concat("start", "path").alias("path"))
        paths = kept(paths.where("up is null").union(longer))
    order = Window.partitionBy("conversation_id").orderBy("path")
    return (
        threads.join(paths, "message_id")
        .withColumn("conversation_id", F.col("path")[0])
        .select("conversation_id", (F.row_number().over(order) - 1).alias("position"), "message_id", "reply_to", (F.size("path") - 1).alias("level"), "text")
    )
