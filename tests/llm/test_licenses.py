"""Licence scans against a search word by word, on made-up texts."""

import random
import re

from pitlake.llm import licenses

SCHEMA = "doc_id long, text string, words string, found long"
NAMED = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for name, label in NAMED.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_names_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    words = ["MIT", "mit", "License", "license", "GNU", "general", "public", "apache", "CC", "by", "CC BY", "MIT License",
             "GNU General Public License", "é", "É1", "K", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "-", ". ", "\n", "/", "'"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "...", "mit", "license mit license", "MIT License " * 3000, "\x80MIT License"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, "cc by", "", 0)]
    out = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out), key=str)
    assert got == sorted(((i, *plain(t)) for i, t, *_ in rows), key=str)
    for r in out:
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and (r.score == 1.0 if r.n_base else 0 <= r.score <= 1)


def test_clauses_are_found_by_their_rare_words(spark):
    mit = licenses.PASSAGES[0].text
    words = mit.split()
    changed = " ".join("thing" if w == "associated" else w for w in words)
    texts = {"whole": "Copyright 2020 A. Person\n" + mit + " and so on", "changed": changed, "cut": " ".join(words[5:]),
             "shuffled": " ".join(sorted(words)), "no key phrase": mit.replace("free of charge", "for a small fee"),
             "narrow": "Licensed under CC BY-NC 4.0, or the GNU General Public License, version 3", "none": "permission to deal in cards"}
    rows = [(i, t, None, None) for i, t in enumerate(texts.values())]
    out = {list(texts)[r.doc_id]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r.labels for k, r in out.items()} == {
        "whole": "mit", "changed": "mit", "cut": "", "shuffled": "", "no key phrase": "", "narrow": "cc-by,cc-by-nc,gpl,gpl-3", "none": ""}
    assert out["whole"].score == 1.0 and 0.9 < out["changed"].score < 1.0 and out["none"].score == 0.0
    assert out["whole"].n_base == 0 and out["narrow"].base_labels == "cc-by,gpl"


def test_scans_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
