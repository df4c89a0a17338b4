"""Finding licence texts and notices in documents.

Known passages are held in an index of their rarest words: how few passages
use a word decides its weight, and of each passage only the words of highest
weight are indexed, with their places.  A document looks up those of its words
that the index knows.  Where enough of them stand as far apart as in a passage,
its mandatory phrases are compared word by word.  All of it is SQL functions
within a row, in one pass over the texts.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.sources.tables import load

INDEXED_WORDS = 8
AGREEING = 0.5  # share of a passage's indexed words that must stand in place
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Passage:
    """A known text with its label; ``phrases`` must stand in a document word for word, without any the whole text must."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


# Names of licences as notices give them.
NAMES = (
    Passage("gpl", "gnu general public license"),
    Passage("apache", "apache license"),
    Passage("cc-by", "cc by"),
    Passage("mit", "mit license"),
)

# Opening clauses and notices of common licences, and narrower names.
PASSAGES = (
    Passage("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                   "documentation files (the Software), to deal in the Software without restriction",
            ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Passage("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
            ("except in compliance with the license",)),
    Passage("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                   "Free Software Foundation", ("gnu general public license as published by",)),
    Passage("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
            ("gnu lesser general public license",)),
    Passage("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
            ("gnu affero general public license",)),
    Passage("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                   "following conditions are met", ("redistribution and use in source and binary forms",)),
    Passage("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                   "granted", ("for any purpose with or without fee",)),
    Passage("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ("mozilla public license",)),
    Passage("unlicense", "This is free and unencumbered software released into the public domain",
            ("free and unencumbered software",)),
    Passage("gpl-2", "gnu general public license version 2"),
    Passage("gpl-3", "gnu general public license version 3"),
    Passage("apache-2", "apache license version 2"),
    Passage("cc-by-nc", "cc by nc"),
    Passage("cc-by-sa", "cc by sa"),
    Passage("cc-by-nd", "cc by nd"),
)


def words_of(text: str) -> list[str]:
    """Words of a passage, which is written in ASCII."""
    return re.findall("[a-z0-9]+", text.lower())


def passage_index(passages: tuple[Passage, ...], indexed: int = INDEXED_WORDS) -> tuple[dict, list]:
    """Places of the indexed words, (passage, place) per word, and what to compare for each passage."""
    texts = [words_of(p.text) for p in passages]
    spread = Counter(w for words in texts for w in set(words))
    postings, compared = {}, []
    for t, (passage, words) in enumerate(zip(passages, texts)):
        weight = {w: math.log(len(texts) / spread[w]) for w in words}
        rare = sorted(range(len(words)), key=lambda i: (-weight[words[i]], i))[:indexed if passage.phrases else 1]
        for i in rare:
            postings.setdefault(words[i], []).append({"passage": t, "place": i})
        phrases = []
        for phrase in passage.phrases or (passage.text,):
            part = words_of(phrase)
            at = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
            phrases.append({"at": at, "words": part})
        compared.append({"label": passage.label, "words": words, "need": math.ceil(AGREEING * len(rare)), "phrases": phrases})
    return postings, compared


def constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def find_passages(documents: DataFrame, passages: tuple[Passage, ...]) -> DataFrame:
    """doc_id, n_words and ``found``: number of the passage, first word (from 0) and share of its words in place.

    Words are runs of digits, letters and other characters beyond ASCII, with A to
    Z as small letters.  Missing texts count as empty.  Every row of the
    documents has one row here, also repeated ones and those without an id.
    """
    postings, compared = passage_index(passages)
    index = constant(postings, "map<string, array<struct<passage: int, place: int>>>")
    known = constant(compared, "array<struct<label: string, words: array<string>, need: int, "
                               "phrases: array<struct<at: int, words: array<string>>>>>")

    def in_place(passage: Column, start: Column) -> Column:
        return F.forall(F.get(known, passage)["phrases"], lambda p: (start + p["at"] >= 0) & (
            F.slice("words", F.greatest(start + p["at"], F.lit(0)) + 1, F.size(p["words"])) == p["words"]))

    def share(passage: Column, start: Column) -> Column:
        words = F.get(known, passage)["words"]
        return F.size(F.filter(words, lambda w, i: F.get("words", start + i) == w)) / F.size(words)

    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower()), BETWEEN_WORDS), "")
    rare = documents.select("doc_id", words.alias("words")).withColumn(
        "rare", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(*postings), i))))
    starts = rare.withColumn("starts", F.sort_array(F.flatten(F.transform("rare", lambda i: F.transform(
        F.element_at(index, F.get("words", i)),
        lambda p: F.struct(p["passage"].alias("passage"), (i - p["place"]).alias("start")))))))
    # In sorted order, equal starts follow each other: n words agree where the same start stands n - 1 places on.
    agreed = starts.withColumn("agreed", F.filter("starts", lambda s, i: F.get(
        "starts", i + F.get(known, s["passage"])["need"] - 1).eqNullSafe(s) & ~F.get("starts", i - 1).eqNullSafe(s)))
    found = F.transform(F.filter("agreed", lambda s: in_place(s["passage"], s["start"])), lambda s: F.struct(
        s["passage"].alias("passage"), s["start"].alias("start"), share(s["passage"], s["start"]).alias("share")))
    return agreed.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))


def scan_licenses(documents: DataFrame, names: tuple[Passage, ...] = NAMES, passages: tuple[Passage, ...] = PASSAGES) -> DataFrame:
    """Licence labels of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where licences
    are named; ``labels`` adds those whose clauses or narrower names were found.
    ``score`` is the largest share of a found passage's words that stand in place,
    0 without any.
    """
    found = find_passages(documents, names + passages)
    labels = F.lit([p.label for p in names + passages])
    base = found.withColumn("base", F.filter("found", lambda f: f["passage"] < len(names)))

    def joined(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda f: F.get(labels, f["passage"])))), ",")

    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        joined("base").alias("base_labels"), joined("found").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))


def build_license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(load(spark, base_dir, "documents"))
