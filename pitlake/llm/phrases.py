"""Phrases whose words occur together more often than apart.

Only the longest windows are counted: at each word, the word with the next ones,
padded at the end of a piece of text.  Every shorter phrase is the beginning of
some windows, so ROLLUP adds up its count from theirs.  A phrase is at most as
frequent as any run of words in it, so a rare run of up to three words ends a window
like the end of a piece.  What is frequent is looked up in a table of bits, whose size
is fixed and which may pass a rare run, never miss a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.llm.common import written
from pitlake.session import ship_library
from pitlake.sources.tables import load

LONGEST = 5
OCCURRENCES = 100
ABSORBED_PERCENT = 100
REPORTED = 2000
PRUNED = 3  # runs of up to so many words are looked up before windows are made
HASH_BITS = 40
SLOT_BITS = 26
SLICE_BYTES = 1 << 21
HELD_ROWS = 1 << 19
END = b"\xff"  # stands for the end of a piece; no UTF-8 text holds this byte
CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Per language and some megabytes of text: its distinct words and where they stand; -1 ends a piece."""
    texts = pd.DataFrame({"lang": batch["lang"].to_pandas(), "text": batch["text"].to_pandas()})
    for lang, some in texts.groupby("lang"):
        slices = some["text"].str.len().cumsum() // SLICE_BYTES
        for _, part in some["text"].groupby(slices):
            data = END.join(t.encode() for t in part).lower().translate(CLEAN).replace(END, b" \xff ").split()
            codes, words = pd.factorize(np.array([END, *data], object))
            yield lang, words[1:], codes - 1


def ahead(values: np.ndarray, places: int, end: object) -> np.ndarray:
    """The value some places on, ``end`` beyond the last one."""
    return np.append(values[places:], np.full(min(places, len(values)), end, values.dtype))


def run_hashes(lang: str, words: np.ndarray, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 and 3 words: a hash of the run that starts at each word, and whether it ends within the piece."""
    single = pd.util.hash_array(np.array([lang.encode() + b" " + w for w in words] + [END], object), categorize=False)
    hashed, inside = single[codes], codes >= 0
    runs = [(hashed, inside)]
    for size in range(1, PRUNED):
        following = ahead(codes, size, -1)
        hashed, inside = hashed * np.uint64(0x9E3779B97F4A7C15) + single[following], inside & (following >= 0)
        runs.append((hashed, inside))
    return runs


def looked_up(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the slot of each hash is set in a table of bits packed in 32s."""
    slots = hashed >> np.uint64(64 - SLOT_BITS)
    return (table[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & 1 == 1


def text_rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")


def merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal rows over several slices of text, holding a bounded number of rows."""
    held, rows = [], 0
    for part in parts:
        held, rows = [*held, part], rows + len(part)
        if rows >= HELD_ROWS:
            table = added_up(held)
            held, rows = table.to_batches(), len(table)
            if rows >= HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from added_up(held).to_batches()


def added_up(parts: list[pa.RecordBatch]) -> pa.Table:
    keys = parts[0].schema.names[:-1]
    return pa.Table.from_batches(parts).group_by(keys).aggregate([("count", "sum")]).rename_columns([*keys, "count"])


def mapped(documents: DataFrame, fields: list[tuple[str, pa.DataType]], make: Callable,
           merge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Rows that ``make(lang, words, codes)`` returns as columns, for all slices of text."""
    kind = pa.schema([("lang", pa.string()), *fields])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, codes in read_words(batch):
                columns = make(lang, words, codes)
                yield pa.record_batch([pa.array([lang] * len(columns[0])), *columns], schema=kind)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merge(made(batches))

    names = {pa.string(): "string", pa.int64(): "long"}
    return text_rows(documents).mapInArrow(rows, ", ".join(f"`{f.name}` {names[f.type]}" for f in kind))


def frequent_runs(documents: DataFrame, least: int) -> np.ndarray:
    """Slots of all runs of up to 3 words with at least ``least`` occurrences, as bits: 8 MB at any size of the corpus."""
    table = np.zeros(1 << SLOT_BITS - 5, np.uint32)
    for sizes in ((0, 1), (2,)):  # longer runs are counted only where both shorter ones in them are frequent
        def make(lang, words, codes, known=table.copy(), sizes=sizes):
            runs, found = run_hashes(lang, words, codes), []
            for size in sizes:
                hashed, inside = runs[size]
                if size > 1:
                    part = looked_up(known, runs[size - 1][0])
                    inside = inside & part & ahead(part, 1, False)
                found.append(np.unique(hashed[inside] >> np.uint64(64 - HASH_BITS), return_counts=True))
            hashed, counts = (np.concatenate(c) for c in zip(*found))
            return [pa.array(hashed.view(np.int64)), pa.array(counts)]

        counts = (mapped(documents, [("hash", pa.int64()), ("count", pa.int64())], make)
                  .groupBy("hash").agg(F.sum("count").alias("count")))
        slot = F.shiftright("hash", HASH_BITS - SLOT_BITS)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))
        packed = (counts.filter(F.col("count") >= least).groupBy(F.shiftright(slot, 5).alias("place"))
                  .agg(F.bit_or(bit).alias("bits")).toPandas())
        table[packed["place"]] |= packed["bits"].to_numpy().astype(np.uint32)
    return table


def word_windows(documents: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """lang, w1 to w``longest`` and their count: each word with those after it, null from the first end or rare run on."""
    def make(lang, words, codes):
        alone, pair, triple = (inside & looked_up(frequent, hashed) for hashed, inside in run_hashes(lang, words, codes))
        live, lead = alone, [np.where(alone, codes, -1)]
        key = lead[0]
        for k in range(1, longest):
            live = live & ahead(pair, k - 1, False)
            if k > 1:
                live &= ahead(triple, k - 2, False)
            lead.append(np.where(live, ahead(codes, k, -1), -1))
            key = pd.factorize(key * (len(words) + 1) + lead[-1])[0]
        key = pd.factorize(key[codes >= 0])[0]
        first = np.unique(key, return_index=True)[1]
        texts = pa.array(words, pa.binary()).cast(pa.string())
        windows = [texts.take(pa.array(row, mask=row < 0)) for row in (w[codes >= 0][first] for w in lead)]
        return [*windows, pa.array(np.bincount(key, minlength=len(first)))]

    return mapped(documents, [*[(f"w{k + 1}", pa.string()) for k in range(longest)], ("count", pa.int64())], make, merged)


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """lang, size, phrase and count of every phrase with at least ``least`` occurrences; size 0 has all words of a language."""
    words = [c for c in windows.columns if c not in ("lang", "count")]
    sums = windows.rollup("lang", *words).agg(F.sum("count").alias("count"), F.grouping_id().alias("left"))
    whole = f"left = shiftleft(1L, {len(words)} - size) - 1"  # others ran into the end of a window
    return (sums.withColumn("size", F.size(F.array_compact(F.array(*words))))
            .filter(whole).filter(f"size = 0 or count >= {int(least)}").select("lang", "size", F.concat_ws(" ", *words).alias("phrase"), "count"))


def part(start: Column, length: Column) -> Column:
    """The words of a phrase from a place (from 1) on, joined again."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def cut_score() -> Column:
    """floor(1000 a n / (l r)), with products of up to 38 digits."""
    return F.expr("(cast(a as decimal(19,0)) * 1000 * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = OCCURRENCES,
                 absorbed: int = ABSORBED_PERCENT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of two or more words in each language.

    A phrase scores floor(1000 a n / (l r)) at its weakest cut, where a, l and r
    count the phrase, its part before and its part after the cut, and n all
    words of the language.  Phrases inside a longer one that has ``absorbed``
    percent of their count are left out.  Letters A to Z count as small ones.
    A missing language is ``und``; missing and empty texts have no words; repeated
    rows count as often as they occur.  Returns lang, rank, phrase, a, l, r, n, score.
    """
    ship_library(documents.sparkSession)
    windows = word_windows(documents, frequent_runs(documents, least), longest)
    counts = written(phrase_counts(windows, least), "phrase-counts")
    totals, phrases = counts.filter("size = 0").select("lang", F.col("count").alias("n")), counts.filter("size > 0")
    candidates = phrases.filter("size > 1")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("size")).alias("rest"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .join(totals, "lang")
              .withColumn("score", cut_score())
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")))

    starts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("start")
    lengths = F.explode(F.sequence(F.lit(2), F.least(F.col("size") - 1, F.col("size") - F.col("start") + 1)))
    inner = (candidates.filter("size > 2").select("lang", "size", "phrase", "count", starts)
             .withColumn("length", lengths)
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(f"longer is null or 100 * longer < {absorbed} * best.a"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= reported)
            .select("lang", "rank", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score"))


def build_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(load(spark, base_dir, "documents"))
