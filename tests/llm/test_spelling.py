"""Spelling groups against a comparison of all words."""

import random
from collections import Counter

from incidentlab.llm.spelling import document_words, spelling_groups


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared_by_hand(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(out, key=lambda r: r[0])


def test_groups_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    words = [None, "", "short", "z" * 70, "z" * 70, "z" * 69, "z" * 69]
    for _ in range(120):  # made-up words over few letters, so that many are one edit apart
        words += ["".join(rng.choice("abñ") for _ in range(rng.choice((7, 8))))] * rng.choice((1, 2, 2, 30, 400))
    words += ["rootword"] * 400 + ["rootwor"] * 40 + ["rootwxr"] * 4
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int")
    got = sorted((tuple(r) for r in spelling_groups(rows).collect()), key=lambda r: r[0])
    assert got == compared_by_hand(words)
    assert any(r[1] != r[2] for r in got if r[1]), "no chain of forms in the sample"
    assert spelling_groups(rows.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ärger, ÀB-c2D"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in document_words(docs).collect()] == [(1, "Ärger"), (1, "Àb"), (1, "c"), (1, "d")]
