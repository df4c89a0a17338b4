"""Packing tokenized documents into training sequences of fixed length.

Lengths are packed, not documents: the number of documents of each length is
all the planner needs, so its work does not grow with the corpus.  Large
lengths are packed by linear grouping: split into groups of equal count and
rounded up to the longest of their group, which leaves few sizes whose
combinations can be searched.  The real documents then take the places of their
rounded lengths, and the small ones fill what is left by best fit.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitlake.llm.common import hash_bucket, with_prefix_sums, written
from pitlake.session import ship_library
from pitlake.sources.tables import load

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Lengths above this part of a sequence are grouped; at most three share a sequence.
LARGE = 1 / 4
GROUPS = 48
# Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000


class WordIds:
    """Ids of a text, word by word, equal to encoding the text as a whole.

    For a tokenizer that lower-cases, drops white space and never joins two
    words.  Words repeat, so their ids are remembered as packed bytes.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str) -> None:
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = [b for b in range(256) if b not in plain]
        # Byte-level alphabet: printable bytes stand for themselves, the others for code points from 256.
        self.letters = {b: 256 + i for i, b in enumerate(other)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            letters = part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = self._pack([t.id for t in self.full.model.tokenize(letters)])
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        if max(low) < "ɐ" and text.isprintable():
            return self._part(low) if low.isalpha() else b"".join(map(self._part, self.SPLIT.findall(low)))
        return self._pack(self.full.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self.words) + len(self.parts) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        words, known = text.split(), self.words
        for w in set(words).difference(known):
            known[w] = self._word(w)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """doc_id, copy, piece, start, length and ids_crc32 of every piece of every document, with ``keep_ids`` the ids too,
    as little-endian unsigned 32-bit integers.

    A document is its ids and an end mark; null and empty texts are the mark
    alone.  Only documents above the capacity are cut.  ``copy`` is the same for all
    pieces of a row and tells rows with one doc_id apart.  Write the result before
    reading it twice: copies are numbered anew each time.
    """
    ship_library(docs.sparkSession)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kind = pa.list_(pa.struct(fields + [("ids", pa.binary())] * keep_ids))
    names = "piece:int,start:long,length:long,ids_crc32:long" + ",ids:binary" * keep_ids

    @F.arrow_udf(f"array<struct<{names}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        out, ids_of, end = [], word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for text in texts.cast(pa.binary()).to_pylist():
            ids = ids_of.encode(text or b"") + end
            out.append([{"piece": i, "start": at // 4, "length": (min(at + 4 * capacity, len(ids)) - at) // 4,
                         "ids_crc32": zlib.crc32(ids[at : at + 4 * capacity]),
                         **({"ids": ids[at : at + 4 * capacity]} if keep_ids else {})}
                        for i, at in enumerate(range(0, len(ids), 4 * capacity))])
        return pa.array(out, kind)

    # The tokenizer stands inside explode: as a column of its own it would be run again to look for empty lists.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), "text")
    return rows.select("doc_id", "copy", F.explode(pieces("text")).alias("p")).select("doc_id", "copy", "p.*")


class Plan:
    """Places for documents by length and rank: runs of equal sequences that each take one."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.used: dict[int, int] = defaultdict(int)
        self.room: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, first: int, n: int, offset: int) -> None:
        self.places.append((length, self.used[length], first, offset))
        self.used[length] += n

    def leave(self, offset: int, first: int, n: int) -> None:
        if offset < self.capacity:
            insort(self.room, (self.capacity - offset, first, n))


def _best_mix(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The fullest sequence with the largest size left and up to two more of the sizes left."""
    a = next(i for i, n in enumerate(left) if n)
    open_ = [i for i, n in enumerate(left) if n - (i == a)]
    best, most = [a], sizes[a]
    for j, b in enumerate(open_):
        if (two := sizes[a] + sizes[b]) > capacity:
            continue
        if two > most:
            best, most = [a, b], two
        for c in open_[j:]:
            if most < two + sizes[c] <= capacity and [a, b, c].count(c) <= left[c]:
                best, most = [a, b, c], two + sizes[c]
                break  # sizes fall, so this is the fullest third
    return best


def _draw(group: list[list[int]], n: int) -> list[list[int]]:
    """Take the next n documents of a group, as runs of equal length."""
    out = []
    while n:
        take = min(n, group[0][1])
        out.append([group[0][0], take])
        group[0][1] -= take
        n -= take
        if not group[0][1]:
            group.pop(0)
    return out


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Pack ``counts[length]`` documents of each length into few sequences."""
    plan = Plan(capacity)
    if n := counts.get(capacity, 0):
        plan.put(capacity, plan.open(n), n, 0)
    large = sorted((x for x in counts if capacity * LARGE < x < capacity), reverse=True)
    total = sum(counts[x] for x in large)
    # Groups hold equal numbers of documents, from the longest on; a length may be shared by two groups.
    groups: list[list[list[int]]] = []
    share, room = max(1, -(-total // GROUPS)), 0
    for x in large:
        n = counts[x]
        while n:
            if not room:
                groups.append([])
                room = share
            groups[-1].append([x, min(n, room)])
            n, room = n - groups[-1][-1][1], room - groups[-1][-1][1]
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    while any(left):
        mix = _best_mix(sizes, left, capacity)
        times = min(left[g] // mix.count(g) for g in set(mix))
        for g in mix:
            left[g] -= times
        first, slots = plan.open(times), [_draw(groups[g], times) for g in mix]
        while times:  # runs of sequences whose real documents have the same lengths
            n, offset = min(slot[0][1] for slot in slots), 0
            for slot in slots:
                plan.put(slot[0][0], first, n, offset)
                offset += slot[0][0]
                slot[0][1] -= n
                if not slot[0][1]:
                    slot.pop(0)
            plan.leave(offset, first, n)
            first, times = first + n, times - n
    for x in sorted((x for x in counts if x <= capacity * LARGE), reverse=True):
        n = counts[x]
        while n:
            at = bisect_left(plan.room, (x, -1, -1))
            if at < len(plan.room):
                free, first, many = plan.room.pop(at)
                each = 1
            else:
                each = min(capacity // x, n)
                free, first, many = capacity, -1, n // each
                first = plan.open(many)
            took = min(many, n)
            if took < many:
                insort(plan.room, (free, first + took, many - took))
            for _ in range(each):
                plan.put(x, first, took, capacity - free)
                free -= x
            plan.leave(capacity - free, first, took)
            n -= took * each
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length``; ``pieces`` is read several times.

    The driver sees one count per length.  A piece finds its place by its rank
    among the pieces of its length; ranks come from two-level sums.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan_packing(counts, capacity).places), np.int64).reshape(-1, 4)
    starts = np.searchsorted(places[:, 0], np.arange(capacity + 2))
    order = F.xxhash64("doc_id", "piece")
    ranked = with_prefix_sums(pieces.withColumn("draw", order), ["length"], hash_bucket(F.col("draw")),
                              ["draw", "doc_id", "piece", "ids_crc32", "copy"], rank=F.lit(1))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        x, r = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(x), np.int64)
        for v in np.unique(x):
            here = x == v
            at[here] = starts[v] + np.searchsorted(places[starts[v] : starts[v + 1], 1], r[here], "right") - 1
        return pa.StructArray.from_arrays([pa.array(places[at, 2] + r - places[at, 1]), pa.array(places[at, 3])],
                                          ["sequence_id", "offset"])

    return ranked.withColumn("at", place("length", F.col("rank").cast("long"))).select(*pieces.columns, "at.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and place every piece; with ``keep_ids`` the result holds the sequences that a trainer reads."""
    return pack_pieces(written(token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids), "token-pieces"), capacity)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def build_packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its sequence of at most 4096 tokens."""
    return pack_documents(load(spark, base_dir, "documents"), default_tokenizer()).drop("copy")
