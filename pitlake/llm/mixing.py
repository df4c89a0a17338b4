"""Mixing document sources to target weights.

A mix takes a number of words from each source.  Words are handed out in
blocks of equal size by Sainte-Lague apportionment: the next block always goes
to the highest quotient target / (2 x blocks so far + 1).  The blocks of a
source are then divided over its shards by the same rule, and each shard takes
its quota from its documents in a seeded order: whole passes first, then the
first blocks of one more pass.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import hash_bucket, lookup_table, with_prefix_sums, written
from pitlake.sources.tables import load

SPACE = r"\x20\x09-\x0D"
WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BLOCK_WORDS = 16
SHARDS = 8
SEED = 20240229


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.split()) if t else 0 for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count(text)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Lague: seats to the highest quotients votes / (2 x seats so far + 1), ties to the first.

    The rounded shares are at most half a seat per party away from the result,
    so only that difference is settled one seat at a time.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    out = [int(v * seats / total + 0.5) for v in votes]
    missing = seats - sum(out)
    if missing > 0:
        heap = [(-v / (2 * out[i] + 1), i) for i, v in enumerate(votes) if v > 0]
        heapq.heapify(heap)
        for _ in range(missing):
            i = heap[0][1]
            out[i] += 1
            heapq.heapreplace(heap, (-votes[i] / (2 * out[i] + 1), i))
    elif missing < 0:
        heap = [(votes[i] / (2 * n - 1), -i) for i, n in enumerate(out) if n]
        heapq.heapify(heap)
        for _ in range(-missing):
            i = -heapq.heappop(heap)[1]
            out[i] -= 1
            if out[i]:
                heapq.heappush(heap, (votes[i] / (2 * out[i] - 1), -i))
    return out


def fill_targets(sizes: list[int], weights: list[float], total: float, passes: float) -> list[float]:
    """Divide ``total`` by weight; no share exceeds ``passes`` times its size, the excess is shared again."""
    full: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        weight = sum(weights[i] for i in free)
        rest = total - sum(passes * sizes[i] for i in full)
        over = [i for i in free if rest * weights[i] / weight > passes * sizes[i]] if weight > 0 else []
        if not over:
            return [passes * sizes[i] if i in full else max(rest, 0) * weights[i] / weight for i in range(len(sizes))]
        full.update(over)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words, draw and shard of each document; the draw is its place in the seeded order."""
    draw = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"),
                       F.pmod(draw, F.lit(SHARDS)).cast("int").alias("shard"))


def plan_mix(sizes: DataFrame, weights: dict | None = None, share: float = 1.5, passes: int = 2,
             block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes from each shard of each source.

    ``sizes`` comes from :func:`document_sizes` and is read several times.
    ``weights`` gives each source its weight; without it, the sources in code
    point order (null last) weigh 3, 1, 2, 3, 1, 2 and so on.  The plan has one
    row per source and shard, so the list of sources must fit the driver, as
    the weights do.  Columns: source, shard, source_size, target, passes (whole
    passes over the shard), mark and words (a further pass takes the documents
    whose draw is below the mark and this many words of the one at it).
    """
    spark = sizes.sparkSession
    cells: dict = defaultdict(lambda: [0] * SHARDS)
    for r in sizes.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect():
        cells[r["source"]][r["shard"]] = r["words"]
    names = sorted(cells, key=lambda s: (s is None, s or ""))
    totals = [sum(cells[s]) for s in names]
    weight = [weights.get(s, 0.0) if weights else WEIGHT_CYCLE[i % 3] for i, s in enumerate(names)]
    targets = fill_targets(totals, weight, share * sum(totals), passes)
    quotas = apportion(targets, round(sum(targets) / block_words))
    take = {}
    for i, s in enumerate(names):
        for shard, blocks in enumerate(apportion(cells[s], quotas[i])):
            words = min(blocks * block_words, passes * cells[s][shard])
            take[i, shard] = divmod(words, cells[s][shard]) if words else (0, 0)
    wanted = [(i, names[i], shard, rest) for (i, shard), (_, rest) in take.items()]
    cells_df = lookup_table(spark, wanted, "cell int, source string, shard int, rest long")
    rows = sizes.alias("a").join(cells_df.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("a.shard") == F.col("b.shard")))
    draws = rows.groupBy("cell", "b.shard", "rest", "draw").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    placed = with_prefix_sums(draws, ["cell", "shard"], hash_bucket(F.col("draw")), ["draw"], start=F.col("size"))
    marks = {(r["cell"], r["shard"]): (r["draw"], (r["rest"] - r["start"]) // r["n"]) for r in placed.filter(
        (F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("size"))).collect()}
    return lookup_table(spark, [
        (names[i], shard, totals[i], float(targets[i]), full, *marks.get((i, shard), (-2**63, 0)))
        for (i, shard), (full, _) in take.items()
    ], "source string, shard int, source_size long, target double, passes int, mark long, words long")


def _with_plan(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan and add ``part``: the words taken beyond the whole passes."""
    p = plan.select(*[F.col(c).alias(f"plan_{c}") for c in plan.columns])
    part = (F.when(F.col("draw") < F.col("plan_mark"), F.col("size"))
            .when(F.col("draw") == F.col("plan_mark"), F.least("size", "plan_words")).otherwise(F.lit(0)))
    return (sizes.join(p, sizes["source"].eqNullSafe(p["plan_source"]) & (sizes["shard"] == p["plan_shard"]))
            .withColumn("part", part))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, once per pass that takes them.

    A document that a pass takes in part is cut after its last word taken
    (``n_chars`` is then counted anew); at most one document per source and
    shard is.  Documents without words have nothing to take and are left out.
    Repeated rows are separate documents.  ``options`` go to :func:`plan_mix`.
    """
    plan = plan_mix(written(document_sizes(docs), "mix-sizes"), **options)
    draw = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
                       draw.alias("draw"), F.pmod(draw, F.lit(SHARDS)).cast("int").alias("shard"))
    copies = F.concat(F.array_repeat(F.col("size"), F.col("plan_passes")), F.array(F.col("part")))
    taken = (_with_plan(rows, plan).select("doc", "size", F.explode(copies).alias("taken")).filter("taken > 0"))
    text = F.when(F.col("taken") < F.col("size"), first_words(F.col("doc.text"), F.col("taken"))).otherwise(F.col("doc.text"))
    new = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return taken.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def build_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target.

    Empty and null texts have size 0 and nothing taken.  An empty table gives
    an empty result.
    """
    sizes = written(document_sizes(load(spark, base_dir, "documents")), "mix-sizes")
    return _with_plan(sizes, plan_mix(sizes)).select(
        "doc_id", "size", F.col("plan_source_size").alias("source_size"), F.col("plan_target").alias("target"),
        (F.col("size") * F.col("plan_passes") + F.col("part")).cast("long").alias("taken"), "shard")
