"""Tests that token ids match the reference tokenizer and round-trip through seekable files."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from halfstar.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokens import Vocabulary
from tests.llm import corpora
from tests.support import assert_same_rows

CHARACTERS = " \n\t\r'sa1.×\xadÀЖªéÿ中😀\u00a0\u0085\u1680\u2003\u3000\x1f\0"
PARTS = [*CHARACTERS, "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def encode(vocabulary, texts, eos_id=7):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        document.tolist()
        for _, ids, lengths in vocabulary.encode([batch], eos_id)
        for document in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@settings(deadline=None, max_examples=15)
@given(st.lists(st.text(), min_size=1), st.randoms(use_true_random=True))
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, texts, rng):
    texts = texts + [
        "".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1000)
    ]
    assert vocabulary.splits_at_words
    assert encode(vocabulary, texts) == [
        corpora.token_ids(text) + [7] for text in texts
    ]


def test_encodes_empty_texts_with_eos_id_exceeding_uint16(vocabulary):
    assert encode(vocabulary, ["", ""], 70_000) == [[70_000], [70_000]]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = ["Hello  World, it's me", ""]
    other_vocab = Vocabulary.load(corpora.tokenizer_file(name))
    assert encode(other_vocab, texts) == [
        corpora.token_ids(text, name) + [7] for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("token files"))
    documents = corpora.with_conflicting_columns(
        corpora.frame(spark, corpora.edge_case_rows())
    )
    write_token_files(documents, folder, vocabulary, 0)
    return folder


def test_edge_case_rows_round_trip_in_order(spark, folder):
    actual = read_token_files(spark, folder).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = [
        (row[0], corpora.token_ids(row[1]) + [0]) for row in corpora.edge_case_rows()
    ]
    assert_same_rows(zip((row.doc_id for row in actual), ids), expected)
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        r.doc_id for r in actual[3:]
    )
    assert [row.n_tokens for row in actual] == list(map(len, ids))
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for tokens in ids for token in tokens
    ]


def test_write_rejects_non_empty_directory(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        write_token_files(corpora.frame(spark, []), folder, vocabulary, 0)


def test_only_requested_frames_are_decompressed(spark, vocabulary, tmp_path):
    texts = [f"document number {i}" for i in range(100)]
    write_token_files(corpora.from_texts(spark, texts), str(tmp_path), vocabulary, 0)
    first_file = min(tmp_path.glob("*.zst"))
    # Corrupt the first document's frame and simulate a partial file left by a failed task.
    content = bytearray(first_file.read_bytes())
    content[10] ^= 0xFF
    first_file.write_bytes(content)
    (tmp_path / "tokens-0000000-00000-0.zst.lost").write_bytes(content[:20])

    actual = read_token_files(spark, str(tmp_path), [1, 2, 4, 99, 1000]).select(
        "doc_id", "ids"
    )
    expected = [
        (i, np.array([*corpora.token_ids(texts[i]), 0], "<u4")) for i in (1, 2, 4, 99)
    ]
    assert_same_rows(actual, [(doc_id, ids.tobytes()) for doc_id, ids in expected])
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_reader_detects_corruption_and_truncation():
    file = io.BytesIO()
    contents = [b"first" * 9, b"second"]
    writer = SeekableWriter(file, 1)
    for content in contents:
        writer.write(content)
    writer.finish(b"note")
    intact = file.getvalue()
    # Simulate a corrupted byte and a truncation at every offset.
    corrupted = [
        intact[:i] + bytes([intact[i] ^ 0x55]) + intact[i + 1 :]
        for i in range(len(intact))
    ]
    n_detected = 0
    for data in [intact, *corrupted, *(intact[:i] for i in range(len(intact)))]:
        try:
            reader = SeekableReader(io.BytesIO(data), len(data))
            assert (reader.note(), list(reader.frames(0, 2))) == (b"note", contents)
        except CorruptFileError:
            assert data is not intact
            n_detected += 1
    assert n_detected == 2 * len(intact)


def test_empty_table(spark, vocabulary, tmp_path):
    assert write_token_files(
        corpora.frame(spark, []), str(tmp_path), vocabulary, 0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
