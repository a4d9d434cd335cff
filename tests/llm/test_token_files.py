"""Round-trip tests for token files and their Elias-Fano index, validated against the tokenizers library."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartloom.errors import StorageError
from chartloom.llm import jobs, word_encoder
from chartloom.llm.byte_vocabulary import tokenizer_path
from chartloom.llm.elias_fano import EliasFano
from chartloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, random_text
from tests.support.compare import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c 'sSΣİ1.,é",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=24
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return word_encoder.WordEncoder(
        Path(tokenizer_path(jobs.WORD_TOKENIZER)).read_text()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=40).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    restored = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert [restored[i] for i in range(len(restored))] == values


def test_select_spans_sample_boundaries_and_encoded_size_is_near_optimal():
    values = np.random.default_rng(0).geometric(1 / 1000, 5000).cumsum()
    encoded = EliasFano.encode(values)
    for start, stop in [(0, 5000), (255, 257), (256, 512), (700, 2049), (4999, 5000)]:
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.5 + np.log2(1000)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word and encoder.encode(pa.array(texts)).to_pylist() == expected


def test_full_word_cache_does_not_affect_encoding(encoder, monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_WORDS", 50)
    for text in (random_text(1, 200), random_text(2, 200), random_text(1, 200)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encoder.tokenizer.encode(text).ids
        ]
        assert len(encoder.known_words) == 50


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [(jobs.WORD_TOKENIZER, 1, 2), (jobs.BYTE_TOKENIZER, 70_000, 4)],
)
def test_edge_case_documents_round_trip_in_order(
    spark, odd_docs, output, name, end_id, id_bytes
):
    manifest_df = write_token_files(odd_docs, output, tokenizer_path(name), end_id)
    rows = sorted(collect_rows(read_token_files(spark, output)), key=lambda row: row[1])
    doc_ids, starts, lengths, token_ids = zip(*rows)

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(zip(doc_ids, token_ids), expected)
    assert (
        list(doc_ids)
        == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
        and manifest_df.count() > 1
    )
    assert (
        list(lengths) == list(map(len, token_ids))
        and list(starts) == [0, *accumulate(lengths)][:-1]
    )
    file_bytes = b"".join(
        path.read_bytes() for path in sorted(Path(output).glob("*.ids"))
    )
    assert np.frombuffer(file_bytes, f"<u{id_bytes}").tolist() == [
        token_id for ids in token_ids for token_id in ids
    ]
    assert_same_rows(
        read_token_files(spark, output, (11, 13)),
        [row for row in rows if row[0] in (11, 12)],
    )
    assert_same_rows(read_token_files(spark, output, (15, 2**63 - 1)), rows[-1:])


def test_empty_input_round_trips_and_non_empty_output_dir_is_rejected(
    spark, no_docs, output
):
    assert write_token_files(
        no_docs, output, tokenizer_path(jobs.WORD_TOKENIZER), 1
    ).isEmpty()
    assert read_token_files(spark, output).collect() == []
    with pytest.raises(StorageError, match="not empty"):
        write_token_files(
            make_df(spark, [(1, "a")]), output, tokenizer_path(jobs.WORD_TOKENIZER), 1
        )


def test_job_matches_tokenizers_library_on_sample_data(
    spark, sample, sample_texts, encoder
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = np.array(
            [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(jobs.export_token_ids(spark, sample), expected)
