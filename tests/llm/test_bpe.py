"""Compare BPE encodings with the reference ``tokenizers`` library, for a lowercasing and a lossless tokenizer."""

import functools
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import bpe
from blotter.llm.bpe_words import MIN_LEAF_BYTES, FAST_PATH_CHARACTERS
from blotter.llm.queries import WORD_TOKENIZER, encoded_documents, get_tokenizer_path
from blotter.session import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    create_documents_df_with_ids,
    read_rows,
    add_conflicting_columns,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@functools.cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@functools.cache
def encoder(name):
    return bpe.Encoder(bpe.read_tokenizer_definition(get_tokenizer_path(name)))


def encode_with_reference(name, text):
    return np.array(
        library(name).encode(text or "", add_special_tokens=False).ids, "<u4"
    )


def assert_encoding_matches_reference(name, texts):
    """Assert that encodings match the reference, both for whole texts and when split into minimum-size leaves."""
    expected = [encode_with_reference(name, text).tobytes() for text in texts]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == expected
    leaves = encoder(name).halve(pa.array(texts), MIN_LEAF_BYTES)
    encoded = [
        encoder(name).merges.encode(pa.array(parts)).to_pylist() for parts in leaves
    ]
    assert encoder(name).join(pa.array(encoded)).to_pylist() == expected


def test_query_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = encode_with_reference(WORD_TOKENIZER, text)
        decoded = library(WORD_TOKENIZER).decode(
            ids.tolist(), skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())),
            )
        )
    assert_same_rows(encoded_documents(spark, sample_dir), expected)


FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'.!1²İΣßé漢🙂\N{COMBINING ACUTE ACCENT}",
    "the",
    "'S",
    "'ll",
    "ing" * 9,
    "a" * 31,
    "</w>",
]
FRAGMENT_STRATEGY = st.sampled_from(
    [*FRAGMENTS, "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
) | st.text(max_size=3)


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=40).map("".join), min_size=1, max_size=4
    )
)
def test_arbitrary_text_encoding_matches_reference(name, texts):
    assert_encoding_matches_reference(name, texts)


@parametrize_tokenizers
def test_long_word_encoding_matches_reference(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("ab", "etaoinsh", "-=.", "漢字語é")
    ]
    assert_encoding_matches_reference(
        name,
        [
            *texts,
            *(
                prefix + unit * 3_001
                for prefix in ("", "b", "th")
                for unit in ("a", "ha", "!")
            ),
        ],
    )


def test_fast_path_characters_match_reference():
    fast_path_chars = re.findall(
        f"[{FAST_PATH_CHARACTERS}]", "".join(map(chr, range(0xD000)))
    )
    text = " ".join(
        f"a{character}a{character}.{character}1'{character}"
        for character in fast_path_chars
    )
    assert (
        encoder(WORD_TOKENIZER).encode(pa.array([text]))[0].as_py()
        == encode_with_reference(WORD_TOKENIZER, text).tobytes()
    )


@parametrize_tokenizers
@pytest.mark.parametrize("leaf_bytes", [MIN_LEAF_BYTES, 1 << 30])
def test_edge_case_encoding_is_independent_of_leaf_size(spark, name, leaf_bytes):
    long_text = "Something<|endoftext|>rather lengthy. " * 30
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (50, long_text + "more"),
        (None, long_text),
        (None, " " * 99),
    ]
    docs = add_conflicting_columns(
        create_documents_df_with_ids(spark, rows), "ids", "id", "leaf", "copies"
    )
    expected = [
        (doc_id, encode_with_reference(name, text).tobytes()) for doc_id, text in rows
    ]
    assert_same_rows(
        bpe.encode(docs, get_tokenizer_path(name), leaf_bytes=leaf_bytes), expected
    )


@parametrize_tokenizers
def test_edge_case_round_trip_matches_reference(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, EDGE_CASE_TEXTS[-1])] * 2,
        (50, "é 1 " * 150_000),
    ]
    docs = add_conflicting_columns(
        create_documents_df_with_ids(spark, rows), "ids", "decoded", "whole"
    )
    encoded = [(doc_id, encode_with_reference(name, text)) for doc_id, text in rows]
    expected = [
        (doc_id, ids.tobytes(), library(name).decode(ids.tolist(), False))
        for doc_id, ids in encoded
    ]
    assert_same_rows(bpe.encode_and_decode(docs, get_tokenizer_path(name)), expected)
    assert (
        collect_rows(
            bpe.encode_and_decode(
                create_documents_df(spark, []), get_tokenizer_path(name)
            )
        )
        == []
    )


def test_lossless_tokenizer_round_trip_preserves_text(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_path),
        tokenizer_path,
    )
    assert collect_column_by_doc_id(decoded, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert (
        collect_rows(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), tokenizer_path),
                tokenizer_path,
            )
        )
        == []
    )


@parametrize_tokenizers
def test_decoding_arbitrary_ids_matches_reference(spark, name):
    rng = random.Random(2)
    id_lists = [
        [],
        *(
            rng.choices([*range(300), 49_407, 50_256, 70_000, 2**32 - 1] * 2, k=60)
            for _ in range(40)
        ),
    ]
    rows = [*enumerate(np.array(ids, "<u4").tobytes() for ids in id_lists), (99, None)]
    encoded = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, ids binary"), "decoded"
    )
    decoded = bpe.decode(encoded, get_tokenizer_path(name))
    assert collect_column_by_doc_id(decoded, "decoded") == [
        *library(name).decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]


def test_rejects_unsupported_tokenizers():
    definition = bpe.read_tokenizer_definition(get_tokenizer_path(WORD_TOKENIZER))
    for override in (
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"model": {**definition["model"], "dropout": 0.1}},
    ):
        with pytest.raises(ValueError):
            bpe.Encoder(definition | override)
