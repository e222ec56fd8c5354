import hashlib

import pytest

from blotter.llm.substring_dedup import remove_repeats
from tests.llm.rows import DOCUMENTS, documents, texts


def expected(rows, length):
    """Remaining bytes by looking up every window; rows in ascending id."""
    first, out = {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], doc_id) < doc_id:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


@pytest.mark.parametrize("length", [50, 64])
def test_equals_a_lookup_of_every_window(spark, length):
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(documents(spark), length).collect()}
    assert got == expected(enumerate(texts()), length)


def test_odd_rows(spark):
    text = hashlib.sha256(b"made up").hexdigest() * 2
    rows = [(None, text, "a"), (1, text, "b"), (1, text, "c"), (2, text, "d"), (3, None, "e")]
    df = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert df.columns == ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    got = sorted(((r.doc_id, r.n_removed) for r in df.collect()), key=str)
    assert got == sorted([(None, 0), (1, 0), (1, 0), (2, 128), (3, 0)], key=str)
    assert remove_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_texts_with_other_columns_are_shuffled_once(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = remove_repeats(spark.read.parquet(str(tmp_path / "documents")))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # One scan feeds the first hashes, the other the shuffle that all joins share.
    assert plan.count("FileScan") == 2
