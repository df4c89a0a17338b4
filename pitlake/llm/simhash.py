"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits.
Fingerprints are compared bit-sliced: one machine word holds the same bit of 64
fingerprints, carry-save counters add up the differences of all 64 at once, and
a block is abandoned once every fingerprint in it is beyond the radius.  Which
fingerprints meet in a block follows from the pigeonhole principle, so no pair
within the radius is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import free_name, written
from pitlake.llm.graph import connected_components
from pitlake.session import ship_library
from pitlake.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
ALL = np.uint64(2**64 - 1)
BYTE_AT = 256 * np.arange(8)
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
# Words per step through one text, and (fingerprint, word) pairs per step through a bucket.
TEXT_STEP = 1 << 18
LANE_STEP = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    counts, n = np.zeros(64), max(1, len(words) - shingle + 1)
    for at in range(0, n, TEXT_STEP):
        some = words[at : min(at + TEXT_STEP, n) + shingle - 1]
        line = b" ".join(some)
        ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = min(shingle, len(some)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
        # How often each value stands in each of the 8 bytes tells how often each bit is set.
        values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_AT).ravel(), minlength=2048)
        counts += (values.reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b, word w holds bit b of values 64w to 64w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; every entry points to the smallest of its set."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def link_groups(values: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the first one of its group that it reaches by steps of at most ``radius`` bits.

    Groups lie side by side; ``ends`` holds the end of each value's group.
    """
    parent, planes = np.arange(len(values)), _planes(values)
    at = np.arange(len(values))
    words = np.where(at + 1 < ends, ((ends - 1) >> 6) - ((at + 1) >> 6) + 1, 0)
    upto = np.cumsum(words)
    begin = 0
    while begin < len(values):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + LANE_STEP, "right")))
        own = np.repeat(at[begin:end], words[begin:end])
        first = np.repeat(upto[begin:end] - words[begin:end], words[begin:end])
        word = ((own + 1) >> 6) + np.arange(len(own)) + (upto[begin - 1] if begin else 0) - first
        begin = end
        low = np.maximum(own + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(ends[own] - 64 * word, 64).astype(np.uint64)
        far = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))
        counters = [np.zeros(len(own), np.uint64) for _ in range((radius + 1).bit_length())]
        for bit in range(64):
            carry = planes[bit, word] ^ (np.uint64(0) - ((values[own] >> bit) & 1).astype(np.uint64))
            for c in counters:
                both = c & carry
                c ^= carry
                carry = both
            beyond = ALL
            for k, c in enumerate(counters):
                beyond = beyond & (c if (radius + 1) >> k & 1 else ~c)
            far |= beyond
            if bit % 8 == 7:
                near = far != ALL
                own, word, far = own[near], word[near], far[near]
                counters = [c[near] for c in counters]
                if not len(own):
                    break
        if len(own):
            i, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            parent = _unite(parent, own[i], 64 * word[i] + lane)
    return parent


def _link_buckets(radius: int):
    def run(batches):
        held_k, held_v = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(keys, values):
            change = np.flatnonzero(np.diff(keys)) + 1
            edges = np.concatenate(([0], change, [len(keys)]))
            sizes = np.diff(edges)
            shared = np.repeat(sizes > 1, sizes)
            values = values[shared]
            if not len(values):
                return None
            sizes = sizes[sizes > 1]
            parent = link_groups(values, np.repeat(np.cumsum(sizes), sizes), radius)
            moved = parent != np.arange(len(values))
            pairs = np.unique(np.stack([values[moved], values[parent[moved]]], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

        for batch in batches:
            held_k = np.concatenate([held_k, batch.column(0).to_numpy()])
            held_v = np.concatenate([held_v, batch.column(1).to_numpy()])
            if len(held_k) < 200_000:
                continue
            cut = int(np.searchsorted(held_k, held_k[-1]))  # the last bucket may go on in the next batch
            if cut and (out := links(held_k[:cut], held_v[:cut])):
                yield out
            held_k, held_v = held_k[cut:], held_v[cut:]
        if len(held_k) and (out := links(held_k, held_v)):
            yield out

    return run


def near_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(node, root) for each distinct fingerprint linked to another one.

    ``prints`` has distinct long values ``fp``.  The 64 bits are cut into
    ``radius + 6`` blocks; two values within the radius agree on all but
    ``radius`` of them, so they share the bucket of one choice of blocks.  With
    two bits, a bucket leaves 16 bits free: it holds at most 65,536 values,
    however many near copies a text has.
    """
    parts = radius + 6
    edges = [round(i * 64 / parts) for i in range(parts + 1)]
    masks = []
    for free in combinations(range(parts), radius):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(parts) if i not in free)
        masks.append(mask - 2**64 if mask >= 2**63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    buckets = prints.select(F.explode(keys).alias("key"), "fp").repartition("key").sortWithinPartitions("key", "fp")
    return connected_components(buckets.mapInArrow(_link_buckets(radius), "u long, v long"))


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column; null texts count as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return prints(text)


def _classes(prints: DataFrame, value: Column, radius: int) -> DataFrame:
    """fp, least (the smallest ``value`` of its rows) and root (equal for linked ones) of each distinct fingerprint."""
    smallest = prints.groupBy("fp").agg(F.min(value).alias("least"))
    linked = near_fingerprints(smallest.select("fp"), radius)
    return written(smallest.join(linked, smallest["fp"] == linked["node"], "left")
                   .select("fp", "least", F.coalesce("root", "fp").alias("root")), "classes")


def with_component(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id reachable over links) of every document.

    Null texts count as empty; all texts without words share fingerprint 0.
    Repeated rows give repeated results.  Copies meet as one fingerprint, so
    groups of copies are never expanded into pairs.
    """
    ship_library(docs.sparkSession)
    prints = written(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "fingerprints")
    classes = _classes(prints, F.col("doc_id"), radius)
    ids = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: the one with the smallest id.

    Rows are numbered and written first, so repeated rows and rows without an
    id are told apart.  A row without an id is kept only where its group has no id.
    """
    ship_library(docs.sparkSession)
    row, fp = free_name(docs, "row"), free_name(docs, "fp")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    rows = written(numbered.withColumn(fp, simhash(F.col("text"), shingle)), "numbered-documents")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = _classes(rows.select("doc_id", F.col(row).alias("row"), F.col(fp).alias("fp")), first, radius)
    kept = classes.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def build_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = with_component(load(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
