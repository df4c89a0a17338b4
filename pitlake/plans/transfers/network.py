"""How close each person is to a watch-listed one over the transfers that link them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.plans.transfers.events import PLACEHOLDER_PAYEE, latest_versions
from pitlake.session import scratch_path
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load


def transfer_links(transfers: DataFrame) -> DataFrame:
    """(person, other) for every two persons with a transfer between them, in both directions; a lone person has itself."""
    person = [F.when(F.col(c) != PLACEHOLDER_PAYEE, F.col(c)) for c in ("debtor_id", "creditor_id")]
    pairs = transfers.select(person[0].alias("a"), person[1].alias("b")).distinct()
    ends = F.explode(F.array(F.struct(F.col("a").alias("person"), F.coalesce("b", "a").alias("other")),
                             F.struct(F.col("b").alias("person"), F.coalesce("a", "b").alias("other"))))
    return pairs.select(ends.alias("link")).select("link.*").where("person IS NOT NULL").distinct()


def nearest_starts(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Steps from each person to the nearest start and which one that is, the smallest on ties; null where none can be reached.

    Breadth-first search from all starts at once: a step extends only the persons
    reached by the one before, and their neighbours are reduced to one row each
    before the shuffle, so a hub costs its links once.  Neighbours reached earlier lie at
    most two steps back, so only those are compared.  Every step is written, and the
    search ends when a step reaches nobody new.
    """
    spark, root = links.sparkSession, scratch_path(links.sparkSession, "search-steps")
    links = stored(links, "links")
    persons = links.select("person").distinct()
    reached = persons.join(starts.select(F.col("person").alias("start")).distinct(), F.col("person") == F.col("start"))
    before, step = None, 0
    while True:
        path = f"{root}/steps={step}"
        reached.select("person", "start").write.parquet(path)
        now = spark.read.schema("person string, start string").parquet(path)
        if now.isEmpty():
            break
        seen = now if before is None else now.unionByName(before)
        reached = (links.join(now, "person").groupBy(F.col("other").alias("person")).agg(F.min("start").alias("start"))
                   .join(seen.select("person"), "person", "left_anti"))
        before, step = now, step + 1
    found = spark.read.schema("person string, start string, steps int").parquet(root)
    return persons.join(found, "person", "left").select("person", "steps", "start")


def build_watchlist_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between each person and the nearest listed one, with that one's id."""
    links = transfer_links(latest_versions(load(spark, base_dir, "transfers")))
    found = nearest_starts(links, load(spark, base_dir, "watch_list").select(F.col("person_id").alias("person")))
    return found.select(F.col("person").alias("person_id"), F.col("steps").alias("hops"), F.col("start").alias("nearest_listed"))
