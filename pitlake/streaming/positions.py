"""Daily positions of banks, kept up to date while transfers arrive.

Two tables grow by commits: the latest version of every message, and a ledger of
changes to positions.  For each micro-batch the ledger gets what its messages now add,
and with the opposite sign what their earlier versions had added.  A position is the
sum of its ledger lines, so it is right after every batch, whatever the order of
arrival.  A batch replayed after a failure replaces its own part of both tables.

The stored versions are read once per batch, four fields and the key of each message;
the batch is the small side of that join.  Old ledger lines are folded into sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlake.session import scratch_path
from pitlake.sources.commits import commit, fold_commits, read_commits
from pitlake.sources.tables import table_path
from pitlake.streaming.dedupe import latest_messages, stream_reader

ACCEPTED = "00"
MONEY = "decimal(28,2)"
POSITION = ["day", "currency", "bank"]
MOVES = ["sent", "received", "rejected", "mentions"]
MESSAGE_COLUMNS = ["pk", "last_modified", "creation_date", "currency", "debtor_participant_code", "creditor_participant_code",
                   "response_code", "transaction_amount"]
LEDGER = T.StructType([T.StructField("day", T.DateType()), T.StructField("currency", T.StringType()), T.StructField("bank", T.StringType()),
                       T.StructField("sent", T.DecimalType(28, 2)), T.StructField("received", T.DecimalType(28, 2)),
                       T.StructField("rejected", T.LongType()), T.StructField("mentions", T.LongType())])


def ledger_lines(messages: DataFrame, sign: int = 1) -> DataFrame:
    """What each message adds to the positions of its two banks, or takes back with ``sign`` -1.

    Amounts are rounded to cents; one that is missing or not a finite number counts as 0.
    """
    accepted = F.coalesce(F.col("response_code") == ACCEPTED, F.lit(False))
    zero = F.lit(0).cast(MONEY)
    amount = F.when(accepted, F.coalesce(F.col("transaction_amount").try_cast(MONEY), zero)).otherwise(zero) * sign

    def line(bank: str, sent: Column, received: Column, rejected: Column) -> Column:
        return F.struct(F.col(bank).alias("bank"), sent.cast(MONEY).alias("sent"), received.cast(MONEY).alias("received"),
                        rejected.cast("bigint").alias("rejected"), F.lit(sign).cast("bigint").alias("mentions"))

    lines = F.array(line("debtor_participant_code", amount, zero, F.when(accepted, 0).otherwise(sign)),
                    line("creditor_participant_code", zero, amount, F.lit(0)))
    return messages.select(F.col("creation_date").alias("day"), "currency", F.explode(lines).alias("_l")).select("day", "currency", "_l.*")


def summed(lines: DataFrame) -> DataFrame:
    """One ledger line per day, currency and bank."""
    return lines.groupBy(*POSITION).agg(*[F.sum(c).cast(LEDGER[c].dataType).alias(c) for c in MOVES])


def positions(ledger: DataFrame) -> DataFrame:
    """Positions of all banks that a message still names."""
    return summed(ledger).where("mentions > 0").select(
        *POSITION, "sent", "received", (F.col("received") - F.col("sent")).cast(MONEY).alias("net"), "rejected")


def post_batch(batch: DataFrame, key: str, messages: str, ledger: str) -> None:
    """Bring both tables up to date with a batch."""
    spark = batch.sparkSession
    arrived = latest_messages(batch)
    known = latest_messages(read_commits(spark, messages, batch.schema, without=key).join(arrived.select("pk"), "pk", "left_semi")).persist()
    now = latest_messages(arrived.unionByName(known))
    commit(summed(ledger_lines(now).unionByName(ledger_lines(known, -1))), ledger, key)
    commit(now, messages, key)
    known.unpersist()
    fold_commits(spark, ledger, LEDGER, summed)
    fold_commits(spark, messages, batch.schema, latest_messages)


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions as of the last finished batch; may be called while the stream runs."""
    return positions(read_commits(spark, f"{root}/ledger", LEDGER))


def run_positions(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all transfers that have arrived at ``source`` and return the positions.

    Tables and checkpoint are kept at ``root``; a later call goes on from there.
    """
    schema = spark.read.parquet(source).schema

    def post(batch: DataFrame, batch_id: int) -> None:
        post_batch(batch, str(batch_id), f"{root}/messages", f"{root}/ledger")

    stream = stream_reader(spark, source, schema, max_files_per_trigger).select(*MESSAGE_COLUMNS)
    (stream.writeStream.foreachBatch(post).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return read_positions(spark, root)


def build_stream_bank_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_positions(spark, table_path(base_dir, "transfers"), scratch_path(spark, "bank-positions"))
