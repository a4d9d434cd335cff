"""Test BPE encoding, decoding and token counting against the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartloom.errors import InputError
from chartloom.llm import batches, bpe, byte_vocabulary, jobs, token_counts
from chartloom.llm.byte_vocabulary import load_vocabulary, tokenizer_path
from chartloom.llm.token_counts import prove_whole_tokens, token_count
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df
from tests.support.compare import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t'srevmldt1٣!é中  \x85\x1c",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=24
).map("".join)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_bpe(vocabulary, texts):
    pre_tokens = vocabulary.pre_tokenize(pa.array(texts, pa.string()))
    return pre_tokens.chain(
        bpe.merge_pre_tokens(vocabulary, pre_tokens.distinct)
    ).to_pylist()


def small_tokenizer(path, merges):
    """Write a copy of the byte-level tokenizer with custom ``merges`` and return its path."""
    spec = json.loads(Path(tokenizer_path(jobs.BYTE_TOKENIZER)).read_text())
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1] + [
        "".join(pair) for pair in merges
    ]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    return str(path)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_batch_encoding_matches_library(vocabulary, library_tokenizer, texts):
    assert encode_with_bpe(vocabulary, texts) == [
        encode_with_library(library_tokenizer, text) for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4).map(" ".join), st.integers(1, 30))
def test_chunking_preserves_token_ids_and_counts(
    vocabulary, library_tokenizer, text, section_bytes
):
    texts = pa.array([f"{text} ends\nhere"])
    expected = encode_with_library(library_tokenizer, f"{text} ends\nhere")
    with patch.object(byte_vocabulary, "SECTION_BYTES", section_bytes):
        assert len(list(vocabulary.sections(texts))) > 1 or len(text) < section_bytes
        assert bpe._encode(vocabulary, texts).to_pylist() == [expected]
        assert token_counts._count_tokens(
            vocabulary, prove_whole_tokens(vocabulary), texts
        ).to_pylist() == [len(expected)]


def test_tokens_do_not_merge_across_document_boundaries(vocabulary, library_tokenizer):
    texts = [
        "a <|endof",
        "text|> it'",
        "s ",
        "",
        " b  ",
        "c'l",
        "l",
        "a",
        "a",
        "aaaaaaa",
    ]
    assert encode_with_bpe(vocabulary, texts) == [
        encode_with_library(library_tokenizer, text) for text in texts
    ]


def test_encodes_decodes_and_counts_edge_case_documents(
    odd_docs, vocabulary, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    encoded = odd_docs.withColumns(
        {
            "ids": bpe.encode("text", vocabulary),
            "n_tokens": token_count("text", vocabulary),
        }
    )
    expected = [
        (
            doc_id,
            ids := encode_with_library(library_tokenizer, text),
            len(ids),
            text or "",
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        encoded.select("doc_id", "ids", "n_tokens", bpe.decode("ids", vocabulary)),
        expected,
    )


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert (
        no_docs.select(
            bpe.round_trip("text", vocabulary), token_count("text", vocabulary)
        ).collect()
        == []
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        malformed.select(bpe.round_trip("text", vocabulary)["decoded"]).first()[0]
        == "a�b"
    )


def test_decoding_partial_characters_and_unknown_ids_matches_library(
    spark, vocabulary, library_tokenizer
):
    multibyte_ids = encode_with_library(library_tokenizer, "😀é")
    sequences = [
        multibyte_ids[:1],
        multibyte_ids[1:],
        [64, 50256, 99_999, 65],
        [],
        [64, None, -3, 65],
        None,
    ]
    decoded = make_df(spark, zip(sequences), ids=pa.list_(pa.int64())).select(
        bpe.decode("ids", vocabulary)
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False)
        for ids in sequences[:4]
    ]
    assert [text for (text,) in collect_rows(decoded)] == [*expected, "ab", ""]


def test_whole_tokens_exclude_entries_unreachable_by_merges(spark, tmp_path):
    path = small_tokenizer(
        tmp_path / "small.json", [["b", "c"], ["a", "b"], ["ab", "c"]]
    )
    small_vocab = load_vocabulary(path)
    assert {
        token for token in prove_whole_tokens(small_vocab).to_pylist() if len(token) > 1
    } == {b"bc", b"ab"}
    count = (
        make_df(spark, [(1, "abc")]).select(token_count("text", small_vocab)).first()[0]
    )
    assert count == len(encode_with_library(Tokenizer.from_file(path), "abc")) == 2


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(InputError, match="normalizer"):
        load_vocabulary(tokenizer_path(jobs.WORD_TOKENIZER))
    with pytest.raises(InputError, match="makes its parts"):
        load_vocabulary(
            small_tokenizer(tmp_path / "unordered.json", [["ab", "c"], ["a", "b"]])
        )


def test_count_and_tokenize_jobs_match_library_on_sample(
    spark, sample, sample_texts, library_tokenizer
):
    encoded = [
        (doc_id, text.encode(), encode_with_library(library_tokenizer, text))
        for doc_id, text in sample_texts.items()
    ]
    counts = [
        (doc_id, len(data), len(ids), len(ids) > 512) for doc_id, data, ids in encoded
    ]
    assert_same_rows(jobs.count_document_tokens(spark, sample), counts)
    digests = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(data).hexdigest(),
        )
        for doc_id, data, ids in encoded
    ]
    assert_same_rows(jobs.tokenize_documents(spark, sample), digests)
