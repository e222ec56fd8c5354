import pytest

from blotter.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import DOCUMENTS, documents, words

LONG, SHORTER = " ".join(words(50, 1)), " ".join(words(49, 2))
TEXTS = [
    "a\nb\nc\nd", "x\na\nb\ny", "a\nb\nc\nd", None, "", "\n\n\n", "\n\n\nz", "one line", "one line",
    "r\nr\nr\nr\nr", "q\n\nb\nq\n\nb", "b\nc\nlast", "y\nx",
    f"k\n{LONG}\nl", f"m\n{LONG}\nn\n{LONG}", LONG, f"k\n{SHORTER}\nl", f"m\n{SHORTER}", SHORTER,
]


def expected(rows, least):
    seen, out = set(), {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - least + 1):
            run = tuple(lines[i:i + least])
            if any(x.strip(" ") for x in run):
                if run in seen:
                    gone |= set(range(i, i + least))
                seen.add(run)
        for i, line in enumerate(lines if least > 1 else []):
            if len(line.split()) >= 50:
                if line in seen:
                    gone.add(i)
                seen.add(line)
        out[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_equals_a_walk_over_all_runs(spark, least):
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(documents(spark, TEXTS), least).collect()}
    assert got == expected(list(enumerate(TEXTS)), least)


def test_odd_rows(spark):
    rows = [(None, "a\nb", 1), (1, "a\nb", 2), (1, "a\nb", 3), (2, "a\nb\nc", 4), (2, "k\na\nb", 5)]
    df = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"))
    assert df.columns == ["doc_id", "text", "n_lines", "n_removed", "n_runs"]
    got = sorted(((r.doc_id, r.text, r.n_runs) for r in df.collect()), key=str)
    assert got == sorted([(None, "a\nb", 0), (1, "a\nb", 0), (1, "a\nb", 0), (2, "c", 1), (2, "k", 1)], key=str)
    assert remove_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0
