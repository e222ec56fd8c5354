import hashlib
import re

from blotter.llm.fingerprints import compare_with_next
from tests.llm.rows import DOCUMENTS, documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def near(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_and_likeness(spark):
    ids = [i * 37 for i in range(len(texts()))]  # far enough apart to fall into many ranges
    rows = [(i, t, "en", "s", 7) for i, t in zip(ids, texts())]
    got = {r.doc_id: r for r in compare_with_next(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    own = [(i, t or "") for i, t in zip(ids, texts())][::-1]
    errors, prints = [], {}
    for (doc_id, text), (_, after) in zip(own, own[1:] + own[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [row.near_edited - near(text, edited), row.near_next - near(text, after)]
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.02


def test_odd_rows(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]
    got = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4 and len({r.fingerprint for r in got if r.n_chars}) == 1
    single = compare_with_next(documents(spark, ["one two three"])).collect()
    assert single[0].near_next == 1.0
    assert compare_with_next(spark.createDataFrame([], DOCUMENTS)).count() == 0
