"""Test table-based BPE encoding and decoding against the tokenizers library applied to full texts."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.errors import JobSetupError
from blocktime.llm import bpe, queries
from blocktime.llm.tasks import create_small_dataframe
from blocktime.llm.vocabulary import WordEncoder
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "..",
    "<|endoftext|>",
    *"' \n\t\xa0ÉİßΣ\N{COMBINING ACUTE ACCENT}½7",
]


@pytest.fixture(scope="module")
def encoder(word_tokenizer) -> WordEncoder:
    return WordEncoder(word_tokenizer.to_str())


def test_common_character_encoding_matches_library(encoder, word_tokenizer):
    texts = [
        f"{character} a{character}{character}B.{character}1"
        for character in map(chr, range(0x500))
    ]
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == [
        word_tokenizer.encode(text).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, word_tokenizer, texts):
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == [
        word_tokenizer.encode(text).ids for text in texts
    ]


def test_corpus_round_trip_matches_library(spark, corpus_dir, word_tokenizer):
    doc_ids, texts = zip(
        *values(queries.read_documents(spark, corpus_dir), "doc_id", "text")
    )
    encoded = [
        encoding.ids
        for encoding in word_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in zip(
            doc_ids,
            encoded,
            word_tokenizer.decode_batch(encoded, skip_special_tokens=False),
        )
    ]
    actual_df = queries.bpe_round_trip(spark, corpus_dir)
    assert sorted(
        values(actual_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_words", [0, 3000])
def test_encodes_edge_case_documents_regardless_of_broadcast_limit(
    odd_docs, word_tokenizer, broadcast_words
):
    actual = values(
        bpe.encode(odd_docs, broadcast_words=broadcast_words),
        "doc_id",
        "token_ids",
        "token_bytes",
    )
    expected = [
        (doc_id, tuple(word_tokenizer.encode(text or "").ids))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, ids, _ in actual) == Counter(
        expected
    )
    assert all(
        np.frombuffer(token_bytes, "<u4").tolist() == ids
        for _, ids, token_bytes in actual
    )


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, word_tokenizer):
    id_lists = [
        None,
        [],
        [320, 49407, 0],
        [320, 49407, 0],
        [99_999, 5, None, 6],
        list(range(49_408)) * 12,
    ]
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, enumerate(id_lists), "number int, token_ids array<int>"
        )
    )
    decoded_df = bpe.decode(df.withColumnRenamed("word", "text"))
    non_null_ids = (
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    )
    expected = [
        word_tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_ids
    ]
    assert sorted(values(decoded_df, "number", "text")) == list(enumerate(expected))
    assert set(values(decoded_df, "row", "position")) == {("my row", "my position")}
    assert values(bpe.decode(df.filter("number = 2").select("token_ids")), "text") == [
        expected[2]
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert bpe.decode(bpe.encode(no_docs)).isEmpty()


def test_rejects_tokenizer_with_whitespace_in_tokens(no_docs, tokenizer_dir):
    with pytest.raises(JobSetupError, match="drops white space"):
        bpe.encode(no_docs, str(tokenizer_dir / "byte_bpe_50k.json"))
