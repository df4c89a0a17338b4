"""Phrase mining against counting in plain Python, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from pitlake.llm import phrases

SCHEMA = "text string, lang string, count long, size int"


def plain(rows, longest, least, absorbed, reported):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for lang in totals:
        best = []
        for (of, p), a in found.items():
            inside = [b for (o, q), b in found.items() if o == lang and len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if of != lang or any(100 * b >= absorbed * a for b in inside):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                  counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:reported])]
    return sorted(out)


@pytest.mark.parametrize("absorbed, reported", [(100, 2000), (60, 7)])
def test_collocations_equal_plain_counts(spark, absorbed, reported):
    rng = random.Random(5)
    words = ["a", "B", "new", "york", "city", "é", "É", "the", "x-1", "\x0b", "ﬀ", "𝒳"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "de", None, "und"]), 1, 2) for _ in range(150)]
    rows += [("New York city hall " * 30, "en", 0, 0)] * 3 + [(None, "fr", 0, 0), ("", "fr", 0, 0), ("one", "it", 0, 0), (" . ", "en", None, None)]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 4, 5, absorbed, reported).collect()
    assert sorted(map(tuple, got)) == plain(rows, 4, 5, absorbed, reported)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(10**15 + 7, 10**15 + 9, 10**14 + 3, 10**13 + 1)], "a long, n long, l long, r long")
    assert counts.select(phrases.cut_score().alias("s")).first().s == 1000 * (10**15 + 7) * (10**15 + 9) // ((10**14 + 3) * (10**13 + 1))


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
