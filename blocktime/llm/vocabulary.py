"""Tokenizer file loading and word-level encoding with a BPE vocabulary that uses end-of-word markers."""

import codecs
import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blocktime.errors import JobSetupError
from blocktime.llm.tasks import lengths_to_offsets
from blocktime.sources import storage

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"

# Required pre-BPE steps, in tokenizer file format. They guarantee that no token spans whitespace.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_TOKENIZER_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKEN_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "decoder": None,
}

# Printable Latin and Cyrillic characters, which are already NFC-normalized and stable across Unicode versions.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{24F}\x{400}-\x{481}]*$"
_PRETOKEN_OR_WORD_END = regex.compile(rf"\n|{_PRETOKEN_PATTERN}")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> str:
    """Read ``path`` from any Spark-supported file system, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise JobSetupError(
                f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}"
    return storage.read_bytes(spark, path).decode()


def read_word_tokenizer(spark: SparkSession, path: str | None) -> str:
    """Read a tokenizer definition and validate that it encodes each word independently."""
    definition = read_tokenizer_file(spark, path, WORD_BPE)
    config = json.loads(definition)
    spans_words = any(
        regex.search(r"\s", token["content"]) for token in config["added_tokens"]
    )
    if spans_words or any(
        config[step] != expected for step, expected in _WORD_TOKENIZER_PIPELINE.items()
    ):
        raise JobSetupError(
            f"{path} is not a lower-casing tokenizer that drops white space and marks word ends"
        )
    return definition


class WordEncoder:
    """Word encoder that matches the tokenizers library exactly, but deduplicates pre-tokens before encoding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, encoding each distinct word in the batch only once."""
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        return _concat_lists(
            self.encode_words(distinct.dictionary).take(distinct.indices), words.offsets
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Plain words skip offset tracking, the library's main cost."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words, token, ignore_case=True)
            )
        other_words = words.filter(pc.invert(is_plain)).to_pylist()
        other_ids = [
            self.tokenizer.encode(word, add_special_tokens=False).ids
            for word in other_words
        ]
        ids = pa.concat_arrays(
            [
                self._encode_plain(words.filter(is_plain)),
                pa.array(other_ids, pa.list_(pa.int32())),
            ]
        )
        plain_first_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        return ids.take(np.argsort(plain_first_order, kind="stable"))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        pretokens = pa.array(_PRETOKEN_OR_WORD_END.findall(lines), pa.string())
        distinct = pretokens.dictionary_encode()
        tokenize = self.tokenizer.model.tokenize
        ids = array("i")
        lengths = array("i")
        for pretoken in distinct.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        ):
            tokens = (
                []
                if pretoken == b"\n"
                else tokenize(
                    codecs.charmap_decode(pretoken, "strict", _BYTE_ALPHABET)[0]
                )
            )
            ids.fromlist([token.id for token in tokens])
            lengths.append(len(tokens))
        ids_by_pretoken = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.asarray(ids, np.int32)
        )
        word_ends = np.flatnonzero(pc.equal(pretokens, "\n")) + 1
        return _concat_lists(
            ids_by_pretoken.take(distinct.indices), np.append(0, word_ends)
        )


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return an encoder cached per process, so a worker parses the vocabulary once for all its tasks."""
    return WordEncoder(definition)
