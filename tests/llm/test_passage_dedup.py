import random

import pytest

from blotter.llm import passage_dedup
from blotter.llm.passage_dedup import SuffixAutomaton, remove_passages
from tests.llm.rows import DOCUMENTS, documents, texts, words


def expected(rows, length):
    """Words left by looking up every window; rows in ascending id."""
    first, out = {}, {}
    for doc_id, text in rows:
        found = (text or "").encode().split()
        gone = set()
        for i in range(len(found) - length + 1):
            if first.setdefault(tuple(found[i:i + length]), doc_id) < doc_id:
                gone.update(range(i, i + length))
        out[doc_id] = ([w for i, w in enumerate(found) if i not in gone], len(found), len(gone))
    return out


def found(df):
    return {r.doc_id: ((r.text or "").encode().split(), r.n_words, r.n_removed) for r in df.collect()}


def some_texts():
    """Passages that start and end in the middle of others, in texts with and without line breaks."""
    r = random.Random(4)
    base = words(400, 77)
    cuts = [(a := r.randrange(300), a + r.randint(45, 100)) for _ in range(40)]
    return [*texts(), *(" ".join(words(30, 500 + i)) + "\n" + "\t".join(base[a:b]) + " \r\n" + " ".join(words(9, 600 + i)) for i, (a, b) in enumerate(cuts)),
            "a " * 300, "a " * 200 + "b", "b a b " * 90]


@pytest.mark.parametrize("most", [10_000, 3])
def test_equals_a_lookup_of_every_window(spark, monkeypatch, most):
    monkeypatch.setattr(passage_dedup, "MOST_PASSAGES", most)
    rows = some_texts()
    want = expected(enumerate(rows), 50)
    assert sum(n for _, _, n in want.values()) > 2000
    assert found(remove_passages(documents(spark, rows))) == want


def test_automaton_gives_the_longest_match_at_each_word():
    r = random.Random(5)
    for _ in range(200):
        known = [[r.choice("ab") for _ in range(r.randint(1, 12))] for _ in range(3)]
        asked = [r.choice("ab") for _ in range(15)]
        automaton = SuffixAutomaton()
        for passage in known:
            automaton.add(passage)
        runs = {"".join(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
        longest = [max((n for n in range(1, i + 2) if "".join(asked[i + 1 - n:i + 1]) in runs), default=0) for i in range(15)]
        assert list(automaton.matches(asked)) == longest


def test_odd_rows(spark):
    text, other = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(None, text, "a"), (1, text, "b"), (1, text, "c"), (2, text + " end", "d"), (2, other, "e"), (3, None, "f"), (4, other, "g")]
    df = remove_passages(spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumnRenamed("n_words", "owner"))
    assert df.columns == ["doc_id", "text", "owner", "n_words", "n_removed"]
    got = {r.owner: (r.text, r.n_removed) for r in df.collect()}
    assert got == {"a": (text, 0), "b": (text, 0), "c": (text, 0), "d": ("end", 60), "e": (other, 0), "f": (None, 0), "g": ("", 60)}
    assert remove_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0
