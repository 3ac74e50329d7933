"""Phrase collocations against plain counting."""

import re
import string
from collections import Counter, defaultdict

from incidentlab.llm.collocations import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted_by_hand(rows, min_count, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts.update((lang, *found[i:i + size]) for i in range(len(found) - size + 1))
    phrases = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    covered = {part for p, n in phrases.items() if len(p) == 4 for part in (p[:3], (p[0], *p[2:]))
               if 2 * n >= counts[part]}
    ranked = defaultdict(list)
    for p, a in phrases.items():
        if p not in covered:
            cuts = [(10**6 * a * a // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            ranked[p[0]].append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(p[0], *p[k:])]))
    return sorted((lang, i, phrase.decode(), -a, left, right, words[lang], -score)
                  for lang, found in ranked.items()
                  for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


def test_collocations_match_plain_counts(spark):
    rows = [("en", "New York City is big. new  york\tcity!"), ("en", "the the the the"), (None, "a b, a b; a b"),
            ("en", None), ("en", ""), ("de", "Über Ära über Ära"), ("de", "ÜBER ära. " * 3), ("en", "york city " * 2000),
            ("", "x y z"), ("en", "x\ry x y")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS a", "'f' AS opening")
    for min_count, top in ((2, 2000), (3, 4)):
        got = sorted(tuple(r) for r in collocations(docs, min_count, top=top).collect())
        assert got == counted_by_hand(rows, min_count, top)
    assert collocations(docs.limit(0)).count() == 0
