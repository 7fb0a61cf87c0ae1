"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from base64 import b64decode

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from annuary.llm import tokenizing
from annuary.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_and_decode,
    encode_documents,
    load_ranks,
)
from annuary.llm.tokenizing import WordwiseEncoder, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0 　 asSt1.,!'<é́Σ😀漢",
    "'ll",
    "'re",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return load_ranks(vocabulary)


@pytest.fixture(scope="module")
def yardstick(vocabulary):
    lines = map(bytes.split, vocabulary.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [ids for chunk in chunks for ids in chunk.to_pylist()]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_wordwise_encoding_matches_tiktoken(tokenizer, yardstick, texts):
    assert encode_texts(WordwiseEncoder(tokenizer), texts) == list(
        map(yardstick.encode_ordinary, texts)
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer, yardstick, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 900)
    encoder = WordwiseEncoder(tokenizer)
    for text in (generate_text(n, 50) for n in range(8)):
        assert encode_texts(encoder, [text]) == [yardstick.encode_ordinary(text)]


def test_documents_round_trip_with_correct_ids_and_offsets(spark, tokenizer, yardstick):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    rows = decode_documents(encode_documents(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert rows == encode_and_decode(docs, tokenizer).drop("packed_ids").collect()
    for row in rows:
        text = row.text or ""
        assert row.token_ids == yardstick.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes, row.record) == (
            text,
            text.encode(),
            "mine",
        )


def test_decoding_preserves_bytes_when_split_mid_character(spark, tokenizer, yardstick):
    ids = yardstick.encode_ordinary("a𝒜")
    sequences = [ids[:-1], ids[-1:], None, [ids[0], None, -1, 10**6]]
    tokens_df = make_df(spark, zip(sequences), "token_ids array<int>")
    head, tail, null, unknown = decode_documents(tokens_df, tokenizer).collect()
    assert head.decoded_bytes + tail.decoded_bytes == "a𝒜".encode()
    assert (head.decoded_text, tail.decoded_text) == ("a�", "�")
    assert (null.decoded_text, unknown.decoded_text) == ("", "a" + "�" * 3)


def test_token_ids_are_independent_of_adjacent_texts():
    tokenizer = load_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    edge_cases = [
        "",
        "a",
        "\n\n",
        "end.\n\n",
        "end  ",
        " a",
        "\na",
        "it'",
        "s",
        ",",
        " ",
    ]
    texts = [
        text
        for first in edge_cases
        for second in edge_cases
        for text in (first, second)
    ]
    (ids,) = WordwiseEncoder(tokenizer).encode(pa.array(texts))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
