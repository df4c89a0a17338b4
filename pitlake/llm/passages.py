"""Removing passages that an earlier document already has.

A byte goes when a string of 50 bytes that covers it also starts in a document
with a smaller id.  Three passes find these strings without moving all text:

1. Every 50-byte window is named by the smallest hash among the short strings
   in it.  Equal windows have equal names; only names that occur in two
   documents go on.
2. The text under shared names is dealt to shards by name, so equal windows
   meet.  Each shard orders its suffixes by induced sorting; neighbours that
   share 50 bytes are one string, which stays in its first document.
3. Each document drops its covered bytes.

Copies within one batch are settled before they are dealt, so a text with very
many copies does not fill a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import written
from pitlake.llm.suffixes import suffix_order
from pitlake.session import ship_library
from pitlake.sources.tables import load

WINDOW = 50
GRAM = 18
SHARD_BYTES = 8 << 20
STEP = 1 << 17
PORTION_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWER = np.cumprod(np.full(STEP + 2 * WINDOW, BASE, np.uint64))
_INVERSE = np.cumprod(np.full(STEP + 2 * WINDOW, pow(BASE, -1, 2**64), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _rolled(some: np.ndarray, width: int) -> np.ndarray:
    """Hash of each string of ``width`` bytes in at most ``STEP`` plus two windows of bytes."""
    sums = np.empty(len(some) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((some + np.uint64(1)) * _POWER[: len(some)], out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= _INVERSE[: len(out)]
    out ^= out >> np.uint64(32)
    out *= MIX
    return out


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each place of a byte array."""
    ends = range(0, max(0, len(data) - width + 1), STEP)
    return np.concatenate([np.empty(0, np.uint64)] + [_rolled(data[at : at + STEP + width - 1], width) for at in ends])


def window_names(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Name of each window of a byte array: the smallest hash of the strings of 18 bytes in it."""
    out = np.empty(max(0, len(data) - window + 1), np.uint64)
    for at in range(0, len(out), STEP):
        least = _rolled(data[at : at + STEP + window - 1], GRAM)
        span, width = 1, window - GRAM + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        np.minimum(least[: len(least) - width + span], least[width - span :], out=out[at : at + STEP])
    return out


def short_names(names: np.ndarray) -> np.ndarray:
    """Half of each name: enough within one shard or document, where a chance meeting only costs a comparison."""
    return names.astype(np.uint32)


def named_pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, document index, start, windows, name) of each run of windows with one name, within its document."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    names = window_names(data)
    begins = np.cumsum(lengths) - lengths
    whole = np.zeros(len(names) + 1, np.int8)  # 1 where windows lie inside one document
    long = lengths >= WINDOW
    np.add.at(whole, begins[long], 1)
    np.add.at(whole, np.minimum(begins + lengths - WINDOW + 1, len(names))[long], -1)
    inside = np.cumsum(whole[:-1], dtype=np.int8) > 0
    change = np.ones(len(names), bool)
    change[1:] = names[1:] != names[:-1]
    change[1:] |= inside[1:] != inside[:-1]
    change[begins[begins < len(names)]] = True
    runs = np.flatnonzero(change)
    size = np.diff(np.append(runs, len(names)))
    keep = inside[runs]
    runs, size = runs[keep], size[keep]
    doc = np.searchsorted(begins, runs, "right") - 1
    return data, doc, runs, size, names[runs]


def _parcels(key: np.ndarray, shards: int, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split columns by the shard of their key."""
    shard = (_mixed(key) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(shard[rows[0]]), [c[rows] for c in columns]


def _by_shard(batches) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(shard, columns) of one shard after the other; rows come sorted by shard."""
    held, shard = None, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[0] != shard:
                yield shard, held
                held = None
            shard, held = row[0], held or [[] for _ in row[1:]]
            for column, value in zip(held, row[1:]):
                column.append(value)
    if held:
        yield shard, held


def _joined(parts: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _rows(names: list[str], *columns, step: int = 100_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), step):
        yield pa.RecordBatch.from_arrays([pa.array(c[at : at + step]) for c in columns], names)


def _parcel_rows(names: list[str], key: np.ndarray, shards: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if parcels := list(_parcels(key, shards, columns)):
        yield from _rows(names, [s for s, _ in parcels], *[[c[k].tobytes() for _, c in parcels] for k in range(len(columns))])


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _portions(batches) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds little text: hashes take many times its memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION_BYTES)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _deal_names(shards: int):
    """First pass, map side: parcels (shard, names, ids).

    At most two documents of a name leave a batch, enough to show that it is
    shared.  The others are settled; their parcels have a negative shard.
    """
    columns = ["shard", "names", "ids"]

    def run(batches):
        for batch in _portions(batches):
            ids = batch.column(0).to_numpy()
            _, doc, _, _, name = named_pieces(_texts(batch.column(1)))
            order = np.lexsort((ids[doc], name))
            name, own = name[order], ids[doc[order]]
            new = np.ones(len(name), bool)
            new[1:] = (name[1:] != name[:-1]) | (own[1:] != own[:-1])
            name, own = name[new], own[new]
            first = np.ones(len(name), bool)
            first[1:] = name[1:] != name[:-1]
            sent = first.copy()
            sent[1:] |= first[:-1]
            yield from _parcel_rows(columns, name[sent], shards, [short_names(name[sent]), own[sent]])
            if not sent.all():
                yield from _rows(columns, [-1 - int(own[0] % 65_536)], [short_names(name[~sent]).tobytes()], [own[~sent].tobytes()])

    return run


def _shared_names(batches):
    """First pass, reduce side: (doc_id, name) for each name that two documents have."""
    for shard, (names, ids) in _by_shard(batches):
        name, own = _joined(names, np.uint32), _joined(ids, np.int64)
        if shard >= 0:
            order = np.argsort(name, kind="stable")
            name, own = name[order], own[order]
            begins = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
            several = np.maximum.reduceat(own, begins) > np.minimum.reduceat(own, begins)
            keep = np.repeat(several, np.diff(np.append(begins, len(name))))
            name, own = name[keep], own[keep]
        yield from _rows(["doc_id", "name"], own, name.view(np.int32))


def _deal_pieces(shards: int):
    """Second pass, map side: parcels (shard, names, ids, starts, lengths, text) of the text under shared names.

    Pieces that a smaller document of the batch has too are settled: they leave
    as spans to remove, in parcels with a negative shard.
    """
    columns = ["shard", "names", "ids", "starts", "lengths", "text"]

    def run(batches):
        for batch in _portions(batches):
            ids, texts, wanted = batch.column(0).to_numpy(), _texts(batch.column(1)), batch.column(2)
            _, doc, at, size, name = named_pieces(texts)
            begins = np.cumsum([0] + [len(t) for t in texts])[:-1]
            listed = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(wanted.offsets.to_numpy()))
            known = np.isin(short_names(name) + _mixed(doc.astype(np.uint64)),
                            wanted.flatten().to_numpy().view(np.uint32) + _mixed(listed))
            doc, start, length, name = doc[known], (at - begins[doc])[known], size[known] + WINDOW - 1, name[known]
            order = np.argsort(ids[doc], kind="stable")
            doc, start, length, name = doc[order], start[order], length[order], name[order]
            own, first = ids[doc], {}
            start, length = start.astype(np.int32), length.astype(np.int32)  # Spark's texts are below 2 GB
            pieces = [texts[d][a : a + n] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            sent = np.fromiter((first.setdefault(p, i) == i for p, i in zip(pieces, own.tolist())), bool, len(pieces))
            if not sent.all():
                done = [x[~sent].tobytes() for x in (own, start, length)]
                yield from _rows(columns, [-1 - int(own[0] % 65_536)], [b""], *[[x] for x in done], [b""])
            for shard, (rows,) in _parcels(name[sent], shards, [np.flatnonzero(sent)]):
                yield from _rows(columns, [shard], [short_names(name[rows]).tobytes()], *[[x[rows].tobytes()] for x in (own, start, length)],
                                 [b"".join([pieces[r] for r in rows])])

    return run


def meeting_pieces(pieces: list[bytes]) -> np.ndarray:
    """True for pieces that may share a window with another piece, by the hashes of their windows."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths)
    hashes = string_hashes(np.frombuffer(b"".join(pieces), np.uint8), WINDOW)
    piece = np.repeat(np.arange(len(pieces)), lengths)[: len(hashes)]
    inside = ends[piece] - np.arange(len(hashes)) >= WINDOW
    hashes, piece = hashes[inside], piece[inside]
    order = np.argsort(hashes)
    equal = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    out = np.zeros(len(pieces), bool)
    out[piece[order[equal]]] = out[piece[order[equal + 1]]] = True
    return out


def repeated_windows(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, length) of the bytes of each piece that a piece with a smaller id also has, as runs."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    text = np.frombuffer(b"\xff".join(pieces) + b"\xfe", np.uint8) + np.uint8(2)  # 1 ends a piece, 0 the text
    order = suffix_order(text, WINDOW)
    ends = np.cumsum(lengths)
    piece = np.repeat(np.arange(len(pieces)), lengths)
    order = order[ends[piece[order]] - order > WINDOW]
    view = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), STEP):
        new[at : at + STEP] = (view[order[at : at + STEP]] != view[order[at - 1 : at - 1 + len(order[at : at + STEP])]]).any(axis=1)
    begins = np.flatnonzero(new)
    own = ids[piece[order]]
    least = np.repeat(np.minimum.reduceat(own, begins), np.diff(np.append(begins, len(order)))) if len(order) else own
    at = np.sort(order[own > least])
    cut = np.append(True, np.diff(at) > 1)[: len(at)]
    runs = at[cut]
    return piece[runs], runs - (ends - lengths)[piece[runs]], np.diff(np.append(np.flatnonzero(cut), len(at))) + WINDOW - 1


def _repeated_spans(batches):
    """Second pass, reduce side: (doc_id, start, length) to remove."""
    columns = ["doc_id", "start", "length"]
    for shard, (names, ids, starts, lengths, text) in _by_shard(batches):
        own, start, length = _joined(ids, np.int64), *(_joined(x, np.int32).astype(np.int64) for x in (starts, lengths))
        if shard < 0:
            yield from _rows(columns, own, start, length)
            continue
        name, data, ends = _joined(names, np.uint32), b"".join(text), np.cumsum(length)
        order = np.argsort(own, kind="stable")
        first: dict[bytes, int] = {}
        place = np.empty(len(own), np.int64)
        for i, a, b in zip(order.tolist(), (ends - length)[order].tolist(), ends[order].tolist()):
            place[i] = first.setdefault(data[a:b], len(first))
        pieces = list(first)
        least = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(least, place, own)
        again = own > least[place]
        yield from _rows(columns, own[again], start[again], length[again])
        own, start, place, name = own[~again], start[~again], place[~again], name[~again]
        # Only names with several texts are left to sort: their windows may meet in part.
        called = np.zeros(len(pieces), np.uint32)
        called[place] = name
        _, group, count = np.unique(called, return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(count[group] > 1)
        open_ = open_[meeting_pieces([pieces[i] for i in open_])]
        if not len(open_):
            continue
        piece, at, size = repeated_windows([pieces[i] for i in open_], least[open_])
        piece = open_[piece]
        by_place = np.argsort(place, kind="stable")
        low, high = (np.searchsorted(place[by_place], piece, side) for side in ("left", "right"))
        rows = np.repeat(np.arange(len(piece)), high - low)
        held = by_place[np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        yield from _rows(columns, own[held], start[held] + at[rows], size[rows])


def cut_spans(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, rest) of a text without the given spans, which may overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.append(True, starts[1:] > ends[:-1])
    begin, end = starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
    kept = [text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)])]
    return int((end - begin).sum()), len(begin), b"".join(kept)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with the spans (start, length), in bytes, that an earlier document already has.

    A doc_id names one document; null texts are empty.  Documents without an id
    are neither earlier nor later than others and have no spans.  Spans of a document
    may overlap.  Documents without any have no row.
    """
    ship_library(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    shards = max(8, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    wanted = written(
        docs.mapInArrow(_deal_names(shards), "shard long, names binary, ids binary")
        .repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_shared_names, "doc_id long, name int")
        .groupBy("doc_id").agg(F.collect_list("name").alias("names")), "shared-names")
    pieces = docs.join(wanted, "doc_id").mapInArrow(
        _deal_pieces(shards), "shard long, names binary, ids binary, starts binary, lengths binary, text binary")
    spans = (pieces.repartition(shards, "shard").sortWithinPartitions("shard")
             .mapInArrow(_repeated_spans, "doc_id long, start long, length long"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def build_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have, as sizes and a digest."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    spans = written(repeated_spans(docs), "repeated-spans")

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept_sha256:string>")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        starts, lengths = (x.to_numpy() for x in found.flatten().flatten())
        ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
        for text, low, high in zip(_texts(texts), [0, *ends[:-1].tolist()], ends.tolist()):
            removed, runs, rest = cut_spans(text, starts[low:high], lengths[low:high]) if high > low else (0, 0, text)
            out.append({"n_removed": removed, "n_spans": runs, "kept_sha256": hashlib.sha256(rest).hexdigest()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return (docs.join(spans, "doc_id", "left")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), kept("text", "spans").alias("k"))
            .select("doc_id", "n_bytes", "k.*"))
