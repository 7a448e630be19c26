"""Chat transcripts for training: drop logged snapshots of longer conversations, render the rest.

Chat logs often store the whole conversation again after every turn. Each conversation's turns
are numbered and hashed cumulatively; a conversation whose last cumulative hash also occurs
inside a longer one is a snapshot of it and is dropped. Of equal conversations the one with the
smallest id stays.

Turns are ordered by ``turn`` (null last), equal ones by a hash; a repeated row counts once. A null
role is rendered as ``unknown``, a null text as the empty text. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def messages(conversations: DataFrame) -> DataFrame:
    """Role and text without nulls, and the columns that put a conversation's messages in order."""
    return conversations.select(
        "conv_id",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("turn").isNull().alias("unnumbered"), "turn",
    ).withColumn("hash_a", F.xxhash64("role", "text")).withColumn("hash_b", F.xxhash64("text", "role", F.lit("b")))


def snapshot_hashes(conversations: DataFrame) -> DataFrame:
    """Two cumulative hashes of every beginning of every conversation; only hashes are shuffled."""
    content = ["unnumbered", "turn", "hash_a", "hash_b"]
    in_order = Window.partitionBy("conv_id").orderBy(*content)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.struct(*content)
    return (
        messages(conversations).select("conv_id", *content)
        .withColumn("repeated", F.coalesce(F.lag(same).over(in_order).eqNullSafe(same), F.lit(False)))
        .where(~F.col("repeated"))
        .withColumn("position", F.row_number().over(in_order))
        .select(
            "conv_id", "position",
            F.bit_xor(F.xxhash64("position", "hash_a")).over(so_far).alias("hash_a"),
            F.bit_xor(F.xxhash64("hash_b", "position")).over(so_far).alias("hash_b"),
            F.lead("position").over(in_order).isNotNull().alias("continues"))
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that no other one contains as its beginning."""
    beginning = ["position", "hash_a", "hash_b"]
    snapshots = snapshot_hashes(conversations)
    keepers = snapshots.groupBy(*beginning).agg(
        F.max("continues").alias("continued"), F.min("conv_id").alias("keeper")).alias("k")
    whole = snapshots.where(~F.col("continues")).alias("c")
    return whole.join(
        keepers,
        [F.col(f"c.{c}") == F.col(f"k.{c}") for c in beginning]
        + [F.col("k.continued") | (F.col("k.keeper") != F.col("c.conv_id"))],
        "left_anti",
    ).select("conv_id")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the marked-up ``text`` of every maximal conversation.

    Turn markers that occur inside a message are defused with spaces.
    """
    message = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "< |$1| >")
    turn = F.concat(F.lit(TURN_START), "role", F.lit("\n"), message, F.lit(TURN_END))
    return (
        messages(conversations)
        .select("conv_id", F.struct("unnumbered", "turn", "hash_a", "hash_b", turn.alias("text")).alias("turn"))
        .join(maximal_conversations(conversations), "conv_id", "left_semi")
        .groupBy("conv_id").agg(F.array_sort(F.collect_set("turn")).alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.array_join("turns.text", "\n").alias("text"))
    )


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation of the log, rendered for training."""
    return render_conversations(
        read_table(spark, tables_dir, "conversations", ("conv_id", "turn", "role", "text")))
