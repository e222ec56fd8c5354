import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.packing import document_sequences, first_fit_decreasing, pack_documents
from blotter.llm.sentence_pieces import SentencePieces, decode_pieces, encode_pieces
from blotter.llm.token_store import Boundaries, elias_fano, global_starts, read_documents, token_shards
from blotter.llm.tokens import Encoder, read_vocabulary, tokenizer_file
from blotter.sources.sinks import stored
from tests.llm.rows import DOCUMENTS, documents, texts


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file())


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(1)
    drawn = ["".join(r.choice("aB .,\n'!1é\t| s— <") for _ in range(r.randint(0, 16))) for _ in range(4000)]
    return [*texts(), "don't <|endoftext|> stop", "a\x85b", "日本 語  テスト", "\x1c x \x1c y", *drawn]


def expected_ids(vocabulary, some):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]


def test_encoder_equals_the_library(vocabulary, odd_texts):
    got = [x.tolist() for x in Encoder(vocabulary).encode(pa.array(odd_texts))]
    assert got == expected_ids(vocabulary, odd_texts)


def test_sentence_pieces_equal_the_library_and_round_trip(spark, odd_texts):
    path = tokenizer_file(name="piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    library, own = SentencePieceProcessor(model_file=path), SentencePieces(model)
    got = [x.tolist() for x in own.encode(pa.array(odd_texts))]
    assert got == [library.encode(t or "") for t in odd_texts]
    assert [own.decode(ids) for ids in got] == [t or "" for t in odd_texts]
    df = encode_pieces(documents(spark).withColumnRenamed("lang", "pieces"), model)
    assert df.columns == ["doc_id", "text", "source", "n_chars", "pieces"]
    assert {r.doc_id: r.pieces for r in df.collect()} == dict(enumerate(got[:len(texts())]))
    decoded = decode_pieces(df.withColumnRenamed("source", "decoded"), model)
    assert decoded.columns == ["doc_id", "text", "n_chars", "pieces", "decoded"]
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts())}
    assert [r.decoded for r in decode_pieces(spark.createDataFrame([(None,), ([],)], "pieces array<int>"), model).collect()] == [None, ""]
    assert encode_pieces(spark.createDataFrame([], DOCUMENTS), model).count() == 0


def test_words_with_a_pattern_are_not_taken_for_each_other(vocabulary):
    """Two letters in the order of the Thue-Morse sequence, and swapped: sums of powers modulo 2**64 are equal for both."""
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    words = [pattern, pattern.translate({97: "b", 98: "a"})]
    assert [x.tolist() for x in Encoder(vocabulary).encode(pa.array(words))] == expected_ids(vocabulary, words)


def test_boundaries_are_found_one_by_one_and_together():
    r = np.random.default_rng(1)
    for n, top in ((1, 1), (5, 5), (200, 300), (1000, 10**6), (130, 2**31)):
        ends = np.sort(r.integers(1, top + 1, n))
        coded = Boundaries(n, *elias_fano(ends))
        assert coded.all().tolist() == ends.tolist() == [coded[i] for i in range(n)]


def test_store_round_trip(spark, vocabulary):
    shards = stored(token_shards(documents(spark), vocabulary), "tokens")
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in global_starts(read_documents(shards), shards).collect()}
    start, want = 0, {}
    for i, ids in enumerate(expected_ids(vocabulary, texts())):
        want[i] = (start, [*ids, 0])
        start += len(ids) + 1
    assert got == want
    assert token_shards(spark.createDataFrame([], DOCUMENTS), vocabulary).count() == 0


def test_every_token_is_packed_once(spark, vocabulary):
    rows = pack_documents(documents(spark), vocabulary, room=128).collect()
    ids = [[*x, 0] for x in expected_ids(vocabulary, texts())]
    for i, own in enumerate(ids):
        pieces = sorted((r.start, r.length, r.ids, r.doc_tokens) for r in rows if r.doc_id == i)
        at = 0
        for start, length, packed, total in pieces:
            assert (start, total) == (at, len(own))
            assert np.frombuffer(packed, "<u4").tolist() == own[start:start + length]
            at += length
        assert at == len(own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= 1.1 * sum(map(len, ids)) / 128 + 1
    assert pack_documents(spark.createDataFrame([], DOCUMENTS), vocabulary).count() == 0


def test_texts_of_one_file_are_encoded_by_many_tasks(spark, vocabulary):
    plan = pack_documents(documents(spark).coalesce(1), vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("hashpartitioning(doc_id")


def test_listed_pieces_have_checksums_of_their_ids(spark, vocabulary, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    ids = [np.array([*x, 0], dtype="<u4") for x in expected_ids(vocabulary, texts())]
    want = [(i, at, crc32(own[at:at + 1024].tobytes())) for i, own in enumerate(ids) for at in range(0, len(own), 1024)]
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in document_sequences(spark, str(tmp_path)).collect()) == want


def test_first_fit_decreasing_takes_the_first_place_with_room():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    rooms, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        place = next((p for p, room in enumerate(rooms) if room >= lengths[i]), len(rooms))
        if place == len(rooms):
            rooms.append(100)
        rooms[place] -= lengths[i]
        want[i] = place
    assert first_fit_decreasing(lengths, 100).tolist() == [want[i] for i in range(500)]
