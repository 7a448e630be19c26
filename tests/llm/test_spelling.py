"""Spelling variants against a comparison of all pairs of words; all words are invented."""

import random
from collections import Counter

import pytest

from darkscope.llm.spelling import letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, letters, least, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= letters).items() if n >= least}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def invented_words():
    draw = random.Random(11)
    words = ["aaaaaaa"] * 40 + ["aaaaaaaa"] * 3 + ["aaaaaab"] * 400 + ["zzz"] * 9 + ["éÿàçöüß"] * 30 + ["éÿàçöü"] * 3
    for _ in range(120):
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randint(5, 9)))
        words += [word] * draw.choice([1, 2, 30, 300])
        for _ in range(3):
            i = draw.randrange(len(word))
            words += [draw.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "x" + word[i + 1:]])] * draw.randint(1, 4)
    return [*words, None, "", "b" * 3000, "b" * 3000, "b" * 3001, "b" * 3001]


@pytest.mark.parametrize("letters, least, ratio", [(7, 2, 10), (2, 1, 2)])
def test_variants_match_all_pairs(spark, letters, least, ratio):
    words = invented_words()
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), letters, least, ratio).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(words, letters, least, ratio)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't say ÉTÉ-2x"), (2, None), (3, "12 ..")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs, 1).collect()] == ["don", "t", "say", "ÉtÉ", "x"]
    assert [r.word for r in letter_runs(docs, 3).collect()] == ["don", "say", "ÉtÉ"]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []
