import random
from collections import Counter
from zlib import crc32

import pytest

from blotter.llm.spelling_variants import group_variants, letter_runs, near_words, with_slips
from tests.llm.rows import DOCUMENTS


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def some_words():
    r = random.Random(1)
    short = {"".join(r.choice("aabé") for _ in range(r.randint(1, 9))) for _ in range(500)}
    long = ["ab" * 20, "ab" * 20 + "a", "b" + "ab" * 20, "x" * 39, "x" * 40, "x" * 41, "x" * 42, "x" * 3000, "x" * 1500 + "y" + "x" * 1499, "x" * 2999]
    return sorted(short | set(long))


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    words = some_words()
    got = sorted(tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect())
    assert got == [(a, b) for a in words for b in words if a != b and one_apart(a, b)]


def test_forms_and_roots(spark):
    counts = {"harbour": 1000, "harbor": 90, "harbo": 8, "harb": 1, "harbur": 100, "market": 5, "markets": 50, "markit": 5, "cart": 4, "care": 40, "case": 40, "lone": 3}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "harbour": (None, "harbour", 1000, 2, None), "harbor": ("harbour", "harbour", 90, 3, 1000), "harbur": ("harbour", "harbour", 100, 2, 1000),
        "harbo": ("harbor", "harbour", 8, 1, 90), "market": ("markets", "markets", 5, 2, 50), "markets": (None, "markets", 50, 1, None), "markit": (None, "markit", 5, 1, None),
        "cart": ("care", "care", 4, 1, 40), "care": (None, "care", 40, 2, None), "case": (None, "case", 40, 1, None), "lone": (None, "lone", 3, 0, None)}
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_and_slips(spark):
    rows = [(i, "Über-Éclairs ABCDEFG7hijklmnop ÄRGERLICH abcdef" + chr(97 + i % 26) + " x" * 3, "", "", 0) for i in range(200)] + [(7, None, "", "", 0)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    expected = Counter()
    for i, text, *_ in rows[:-1]:
        for run in ("Éclairs", "abcdefg", "hijklmnop", "ÄrgerliCH".replace("CH", "ch"), "abcdef" + chr(97 + i % 26)):
            h = crc32(f"{i}:{run}".encode())
            at = h % len(run)
            expected[i, run if h % 31 else run[:at] + run[at + 1:]] += 1
    assert Counter(tuple(r) for r in with_slips(letter_runs(df)).collect()) == expected
