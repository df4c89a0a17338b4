"""Text jobs on small made-up documents, odd rows included, against plain Python versions."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

from pitlake.llm import mixing, packing, passages, pii, quality, sharding, simhash
from pitlake.llm.suffixes import suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = "a passage of rather many words that two documents share, letter by letter, from here to there"
# Made up for the tests: repeated rows, nulls, one source with most rows, and invented personal data.
TEXTS = [
    None, "", " \n\t ", "one", "two words", "Die Größe der Häuser — ñandú", "one", "one",
    *[f"document number {i} tells of {i * i} things and {SHARED if i % 3 == 0 else 'nothing else'}" for i in range(30)],
    "x" * 70, "x" * 60, "long " * 9000, f"start {SHARED}", f"{SHARED} end {SHARED}",
    "write to ann.lee@mail.example.org or 10.0.0.255, card 4111 1111 1111 1111, call +1 (415) 555-0199",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 11 == 0 else "ab"[i % 5 == 0], len(t or ""), "size", "shard") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def lake(docs, tmp_path_factory):
    """A folder with the documents, and one with an empty table."""
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("full", "empty"))
    docs.write.parquet(f"{full}/documents.parquet")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    return full, empty


@pytest.mark.parametrize("job", [
    mixing.build_source_mix, simhash.build_near_duplicates, passages.build_repeated_passages, sharding.build_balanced_shards,
    pii.build_personal_data, packing.build_packed_sequences])
def test_empty_table_gives_empty_result(spark, lake, job):
    assert job(spark, lake[1]).count() == 0


def test_apportionment_gives_each_block_to_the_highest_quotient():
    votes, seats = [53.0, 24.0, 23.0, 0.0], [0, 0, 0, 0]
    for n in range(1, 60):
        best = max(range(4), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))
        seats[best] += 1
        assert mixing.apportion(votes, n) == seats


def test_mix_meets_targets_and_repeats_at_most_twice(spark, lake):
    rows = mixing.build_source_mix(spark, lake[0]).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sources = {(r["source_size"], r["target"]) for r in rows}
    for size, target in sources:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 2 * mixing.BLOCK_WORDS * mixing.SHARDS
    assert sum(t for _, t in sources) == pytest.approx(1.5 * sum(s for s, _ in sources))
    assert sorted(rows) == sorted(mixing.build_source_mix(spark, lake[0]).collect())


def test_mixed_documents_keep_their_columns_and_words(docs, spark, lake):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r["text"])) for r in mixed.collect())
    assert words == sum(r["taken"] for r in mixing.build_source_mix(spark, lake[0]).collect())
    assert all(r["text"] == TEXTS[r["doc_id"]][: len(r["text"])] for r in mixed.collect())


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, lake):
    rows = {r["doc_id"]: r for r in simhash.build_near_duplicates(spark, lake[0]).collect()}
    prints = [plain_fingerprint(t or "") for t in TEXTS]
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(TEXTS))] == prints
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [rows[i]["component_id"] for i in range(len(TEXTS))] == group


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Made-up rows: repeated ones, copies under other ids, and rows without an id."""
    one, two, three, four = (f"{w} tells of quite different things than {w[::-1]} does" for w in ("river", "copper", "window", "harvest"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (3, three), (3, three), (4, None), (None, ""), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (None, two), (3, three), (4, None), (None, four)], key=str)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_links_equal_pairwise_comparison(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(-(2**62), 2**62, 12)
    values = np.unique(np.concatenate([b ^ np.bitwise_or.reduce(1 << rng.integers(0, 63, (25, 2)), axis=1) for b in base]))
    sizes = np.array([1, 90, 3, len(values) - 94])
    parent = simhash.link_groups(values, np.repeat(np.cumsum(sizes), sizes), radius)
    for end, n in zip(np.cumsum(sizes), sizes):
        expect = np.arange(end - n, end)
        near = np.bitwise_count(values[end - n : end, None] ^ values[None, end - n : end]) <= radius
        for _ in range(n):
            expect = np.where(near, expect, end).min(axis=1)
        assert parent[end - n : end].tolist() == expect.tolist()


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(5)
    for letters, n in ((1, 40), (2, 200), (4, 300), (200, 300)):
        text = np.append(rng.integers(1, letters + 1, n), 0).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_order(text, n).tolist() == sorted(range(n + 1), key=lambda i: raw[i:])


def test_repeated_passages_leave_first_copies(spark, lake):
    seen, expect = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, w in enumerate(windows):
            if w in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(windows)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        expect[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest())
    rows = passages.build_repeated_passages(spark, lake[0]).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expect


def test_shards_keep_groups_whole_and_slots_gapless(spark, lake):
    rows = sharding.build_balanced_shards(spark, lake[0]).collect()
    assert len(rows) == len(TEXTS)
    shards, texts = {}, {}
    for r in rows:
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert texts.setdefault(data, r["shard"]) == r["shard"]
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and set(shards) <= set(range(24))


def test_best_fit_takes_the_tightest_shard():
    sizes = sorted(np.random.default_rng(2).integers(1, 60, 300).tolist(), reverse=True)
    where, used = sharding.best_fit_decreasing(sizes, 100)
    room, expect = [], []
    for size in sizes:
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        if not fits:
            room.append(100)
        expect.append(min(fits)[1] if fits else len(room) - 1)
        room[expect[-1]] -= size
    assert (where, used) == (expect, len(room))


def test_personal_data_is_found_and_masked(docs):
    found = pii.find_spans(TEXTS[-1])
    assert [s[0] for s in found] == ["email", "ip", "card", "phone"]
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[len(TEXTS) - 1] == "write to <EMAIL> or <IP>, card <CARD>, call <PHONE>"
    assert all(masked[i] == t for i, t in enumerate(TEXTS[:-1]))


@pytest.mark.parametrize("text, kinds", [
    ("card 4111 1111 1111 1112", []), ("300.1.1.1 and 1.2.3", []), ("a@b", []), ("a@b.c_d@e.f", ["email", "email"]),
    ("account GB82 WEST 1234 5698 7654 32", ["iban"]), ("GB82 WEST 1234 5698 7654 33", []),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF", ["iban"]), ("DE89 3704 0044 0532 0130 00 12345", ["iban"]),
    ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32", ["iban", "iban"]), ("DE89 3704 0044 0532 0130 001", []),
    ("ssn 078-05-1120", ["social"]), ("part 078-05-1120", []), ("1.2.3.4.5.6.7.8", ["ip", "ip"]), ("9" * 50_000, []),
])
def test_validators_and_context_decide(text, kinds):
    """The numbers are invented or published examples."""
    assert [s[0] for s in pii.find_spans(text)] == kinds


def test_account_number_is_masked_without_the_words_after_it():
    """The number is a published example."""
    assert pii.mask_text("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF") == "IBAN <IBAN> BIC COBADEFF"


def test_quality_model_separates_held_out_rows(spark):
    good = [(i, " ".join(["the house stands near a quiet river."] * (3 + i % 7)) + f" It is {i}.") for i in range(0, 400, 2)]
    poor = [(i, "BUY!! NOW$$ " * (2 + i % 9) + "###") for i in range(1, 400, 4)]
    docs = spark.createDataFrame([*good, *poor, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in poor] + [(9, None)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == len(good) + len(poor) + 2 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert np.mean([(r["score"] >= quality.THRESHOLD) == (r["doc_id"] % 2 == 0) for r in tested]) > 0.95
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_rows_without_id_are_judged_by_their_own_text(spark):
    """Good and poor rows share a missing id; a column is named as one of the model's own."""
    good, poor = "The river runs past the old mill and on to the sea. " * 8, "$$$ buy !!! ### now %%% " * 20
    rows = [(i, good + str(i) if i % 2 else poor + str(i), "x") for i in range(200)] + [(None, good, "y"), (None, poor, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good_id string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert [r["text"] for r in kept.filter("doc_id is null").collect()] == [good]


def test_near_duplicates_leave_other_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8, 9), (2, "a b c", 5, 6, 7), (3, "d e f", 3, 4, 5)],
                                 "doc_id long, text string, fp long, row long, _row long")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(1, "a b c", 7, 8, 9), (3, "d e f", 3, 4, 5)]


def test_documents_without_id_keep_their_passages(spark, tmp_path):
    text = "x" * 30 + SHARED
    spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r["n_removed"] for r in passages.build_repeated_passages(spark, str(tmp_path)).collect()}
    assert rows == {None: 0, 1: 0, 2: len(text)}


def test_packing_keeps_every_token_once(spark, lake):
    encoder = packing.WordIds(packing.default_tokenizer())
    rows = packing.build_packed_sequences(spark, lake[0]).collect()
    sequences = {}
    for i, text in enumerate(TEXTS):
        ids = encoder.full.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(r for r in rows if r["doc_id"] == i)
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in pieces] == [
            (a, len(ids[a : a + 4096]), zlib.crc32(np.array(ids[a : a + 4096], "<u4").tobytes())) for a in range(0, len(ids), 4096)]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_sequences_can_be_read_back(spark):
    """Repeated rows under one id, cut documents and missing texts."""
    rows = [(1, "one two"), (1, "one two"), (2, "long " * 300), (None, None), (3, "long " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    out = packing.pack_documents(docs, packing.default_tokenizer(), capacity=64, keep_ids=True).collect()
    encode = packing.word_ids(packing.default_tokenizer()).encode
    found = {}
    for r in sorted(out, key=lambda r: r["piece"]):
        found.setdefault((r["doc_id"], r["copy"]), []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        assert len(r["ids"]) == 4 * r["length"] and r["offset"] + r["length"] <= 64
    want = [(i, [*np.frombuffer(encode((t or "").encode()), "<u4").tolist(), 1]) for i, t in rows]
    assert sorted(((i, ids) for (i, _), ids in found.items()), key=str) == sorted(want, key=str)


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(3)
    lengths, n = np.unique(np.minimum(4096, rng.lognormal(6.5, 1.1, 20_000).astype(int) + 1), return_counts=True)
    plan = packing.plan_packing(dict(zip(lengths.tolist(), n.tolist())))
    assert plan.sequences <= 1.01 * (lengths * n).sum() / 4096 + 1
