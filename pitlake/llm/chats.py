"""Chat logs to training text.

A chat service may log a conversation after every turn, so the log holds each
conversation many times, always a little longer.  Only conversations that no
longer one begins with are kept, then written out in a chat template.  Turns
are matched by running hashes: the sum of the hashes of (position, role, text)
up to a turn stands for all turns up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import with_prefix_sums, written
from pitlake.sources.tables import load

PART_TURNS = 512
LOW = 0xFFFFFFFF


def ordered_turns(log: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role, text and the running hash (low, high) after each turn.

    Repeated rows count once.  Turns follow ``turn``, then role and text; turns
    without a number come last.  A missing role is ``unknown``, a missing text
    empty; rows without conv_id belong to no conversation and are left out.
    """
    turns = written(log.filter("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct(), "turns")
    block = F.floor(F.col("turn") / PART_TURNS)
    order = ["turn", "role", "text"]
    placed = with_prefix_sums(turns, ["conv_id"], block, order, position=F.lit(1))
    hashed = written(placed.withColumn("hash", F.xxhash64("position", "role", "text")), "turns-hashed")
    low, high = F.col("hash").bitwiseAND(F.lit(LOW)), F.shiftrightunsigned("hash", 32)
    part = F.floor(F.col("position") / PART_TURNS)
    sums = with_prefix_sums(hashed, ["conv_id"], part, ["position"], low=low, high=high)
    return sums.select("conv_id", "position", "role", "text", (F.col("low") + low).alias("low"), (F.col("high") + high).alias("high"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of the conversations that no other one begins with; of equal ones the smallest conv_id.

    ``turns`` comes from :func:`ordered_turns` and is read several times.
    """
    ends = (turns.groupBy("conv_id").agg(F.max(F.struct("position", "low", "high")).alias("end"))
            .select("conv_id", "end.*"))
    ends = ends.groupBy("position", "low", "high").agg(F.min("conv_id").alias("conv_id"))
    last = turns.groupBy("conv_id").agg(F.max("position").alias("last"))
    begun = (turns.join(last, "conv_id").filter("position < last").select("position", "low", "high").distinct())
    return ends.join(begun, ["position", "low", "high"], "left_anti").select("conv_id", (F.col("position") + 1).alias("turns"))


def render_conversations(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per conversation and run of 512 turns, so that no row grows without bound."""
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    rows = turns.join(kept, "conv_id").select("conv_id", "turns", F.floor(F.col("position") / PART_TURNS).cast("int").alias("part"),
                                              "position", line.alias("line"))
    return (rows.groupBy("conv_id", "part").agg(F.first("turns").alias("turns"),
                                                F.array_sort(F.collect_list(F.struct("position", "line"))).alias("lines"))
            .select("conv_id", "part", "turns", F.array_join("lines.line", "").alias("text")))


def format_chats(log: DataFrame) -> DataFrame:
    """Collapse a chat log to its longest conversations and render them."""
    turns = written(ordered_turns(log), "turns-ordered")
    return render_conversations(turns, longest_conversations(turns))


def build_chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training text of every conversation that is not the beginning of another."""
    return format_chats(load(spark, base_dir, "conversations"))
