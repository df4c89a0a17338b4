"""Dealing documents to shards of nearly equal size without splitting groups.

Documents with the same text form a group that stays together.  Groups are
packed by best-fit decreasing: from large to small, each enters the shard with
the least room that still holds it, found in a balanced search tree.  The
smallest capacity at which the groups fit the wanted number of shards is found
by bisection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import hash_bucket, lookup_table, with_prefix_sums, written
from pitlake.sources.tables import load

SHARDS = 24
ROW_BYTES = 8
# A group below this part of a shard is packed together with other small groups.
FINEST = 1 / 400


class RoomTree:
    """Shards by room left, in a treap: a search tree balanced by random priorities."""

    def __init__(self) -> None:
        self.root = None

    def add(self, room: int, shard: int) -> None:
        key = (room, shard)
        low, high = self._split(self.root, key)
        node = [key, hash((shard, room, 77)), None, None]
        self.root = self._merge(self._merge(low, node), high)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that is at least ``least``."""
        low, high = self._split(self.root, (least, -1))
        if high is None:
            self.root = low
            return None
        path = []
        node = high
        while node[2] is not None:
            path.append(node)
            node = node[2]
        if path:
            path[-1][2] = node[3]
        else:
            high = node[3]
        self.root = self._merge(low, high)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a if b is None else b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Shard of each item and number of shards; ``sizes`` must fall.  An item above the capacity fills a shard alone."""
    tree, where, shards = RoomTree(), [], 0
    for size in sizes:
        found = tree.take(size)
        room, shard = found if found else (max(capacity, size), shards)
        shards += found is None
        where.append(shard)
        tree.add(room - size, shard)
    return where, shards


def level_shards(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing at the smallest capacity found that needs at most ``shards`` shards."""
    low = max(-(-sum(sizes) // shards), sizes[0])
    high = 2 * low
    best, _ = best_fit_decreasing(sizes, high)
    while low < high and high - low > low // 20_000:
        middle = (low + high) // 2
        where, used = best_fit_decreasing(sizes, middle)
        if used <= shards:
            best, high = where, middle
        else:
            low = middle + 1
    return best


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to rows with a ``group_key`` (long, not null) and a ``size``.

    Groups of at least ``FINEST`` of a shard are packed one by one; there are at
    most ``shards / FINEST`` of them.  Smaller groups are first joined by hash
    to as many bundles, so the driver packs a bounded list at any input size.
    ``rows`` is read several times.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = round(shards / FINEST)
    large = groups.filter(F.col("size") >= max(1, total // most)).collect()
    bundle = F.pmod(F.xxhash64("group_key"), F.lit(most)).cast("int")
    small = (groups.filter(F.col("size") < max(1, total // most)).groupBy(bundle.alias("bundle"))
             .agg(F.sum("size").alias("size")).collect())
    items = sorted([(-r["size"], 0, r["group_key"]) for r in large] + [(-r["size"], 1, r["bundle"]) for r in small])
    where = level_shards([-s for s, _, _ in items], shards) if items else []
    placed = [(k, key, shard) for (_, k, key), shard in zip(items, where)]
    alone = lookup_table(spark, [x[1:] for x in placed if not x[0]], "group_key long, own int")
    joint = lookup_table(spark, [x[1:] for x in placed if x[0]], "bundle int, joint int")
    return (rows.withColumn("bundle", bundle).join(alone, "group_key", "left").join(joint, "bundle", "left")
            .withColumn("shard", F.coalesce("own", "joint")).drop("own", "joint", "bundle"))


def build_balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document: 24 shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes (null: none) plus 8.  Null and
    empty texts form one group.  Slots number a shard's documents from 0 in a
    hashed order.  Shards can only be as equal as the largest group allows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(load(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group_key")), "shard-sizes")
    dealt = written(assign_shards(rows).withColumn("place", F.xxhash64("doc_id")), "shard-dealt")
    slots = with_prefix_sums(dealt, ["shard"], hash_bucket(F.col("place")), ["place", "doc_id", "text_crc32"],
                             slot=F.lit(1))
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
