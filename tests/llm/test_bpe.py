"""Tests for the tree-reduction BPE tokenizer, using tiktoken as the reference."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from batchwright.llm.bpe import Tokenizer, decode_documents, encode_documents
from tests.llm.corpora import make_edge_case_docs, make_df, make_text
from tests.support import rows

thorough_settings = settings(deadline=None, database=None, max_examples=300)

# Fragments that occur at pre-tokenization boundaries, plus two deliberately invalid UTF-8 sequences.
FRAGMENTS = [
    *map(
        str.encode,
        [" ", " ", "  ", "the", "ll", *"s'.7é語🙂\n\x1c\x85\xa0\u2003\u3000"],
    ),
    b"\xc3",
    b"\xa9",
]


def build_reference_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    options = {"pat_str": tokenizer.pattern, "mergeable_ranks": tokenizer.ranks}
    return tiktoken.Encoding("peer", special_tokens={}, **options)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def peer(tokenizer) -> tiktoken.Encoding:
    return build_reference_encoding(tokenizer)


@thorough_settings
@given(
    text=st.text(
        st.characters(max_codepoint=0x700) | st.sampled_from("the's \n 日本語🙂½")
    )
)
def test_encode_matches_tiktoken_and_round_trips(tokenizer, peer, text):
    assert tokenizer.encode(text) == peer.encode_ordinary(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@thorough_settings
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), max_size=6))
def test_batch_encoding_matches_per_text_encoding(tokenizer, peer, texts):
    expected = [peer.encode_ordinary(text.decode(errors="replace")) for text in texts]
    assert tokenizer.encode_all(texts).to_pylist() == expected


def test_batch_encoding_skips_word_splitting_with_custom_pattern(tokenizer):
    custom_tokenizer = Tokenizer(tokenizer.ranks, r"[\s\S]{1,3}")
    texts = ["another one", "", "another"]
    actual = custom_tokenizer.encode_all([text.encode() for text in texts]).to_pylist()
    assert actual == build_reference_encoding(custom_tokenizer).encode_ordinary_batch(
        texts
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", "=", "7", "語", make_text(1, 9).replace(" ", "")]
)
def test_long_pieces_with_cascading_boundary_merges_match_tiktoken(
    tokenizer, peer, unit
):
    text = "<|endoftext|>" + unit * 1001
    assert tokenizer.encode(text) == peer.encode_ordinary(text)


@thorough_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_join_matches_full_encoding_at_every_split_for_any_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(vocabulary)})
    assert tokenizer.encode(text) == build_reference_encoding(
        tokenizer
    ).encode_ordinary(text)
    data = text.encode()
    encode = tokenizer.encode_bytes
    for split in range(len(data) + 1):
        assert tokenizer.join(encode(data[:split]), encode(data[split:])) == encode(
            data
        )


def test_documents_round_trip(spark, tokenizer, peer):
    input_df = make_df(spark, make_edge_case_docs())
    decoded_df = decode_documents(encode_documents(input_df, tokenizer), tokenizer)
    assert decoded_df.columns == [*input_df.columns, "decoded"]
    actual = rows(decoded_df, "text", "token_ids", "decoded")
    assert len(actual) == len(make_edge_case_docs())
    for text, token_ids, decoded_bytes in actual:
        assert (token_ids, decoded_bytes) == (
            peer.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, tokenizer):
    token_id_rows = [(None,), ([None],), ([10**6],), ([],)]
    decoded_df = decode_documents(
        spark.createDataFrame(token_id_rows, "token_ids array<int>"), tokenizer
    )
    assert rows(decoded_df, "decoded") == [(b"",), (None,), (None,), (None,)]
    assert rows(encode_documents(make_df(spark, []), tokenizer, round_trip=True)) == []
