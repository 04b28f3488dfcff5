"""Byte-level BPE encoding and decoding as column functions, backed by a `MergeAutomaton`.

The tokenizers library handles only normalisation and pre-tokenization, as configured in the
tokenizer file. Merges are compiled once into broadcast tables rather than applied at encode time.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from starloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    reduce_rows,
)
from starloom.llm.automaton import MergeAutomaton
from starloom.llm.execution import make_arrow_udf, sanitise_text
from starloom.llm.tokens import (
    supports_per_word_encoding,
    encode_with_word_cache,
    build_word_splitter,
)
from starloom.llm.words import WordCache, Words

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100, U+0101, ...
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHER_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(OTHER_BYTES)
}
# Each added token is represented as a single-character word outside the byte-level alphabet.
FIRST_ADDED_CODE_POINT = 0x200

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class AutomatonTokenizer:
    """BPE tokenizer whose output matches the tokenizers library for the same tokenizer file.

    Special tokens are never added, skipped or hidden, and no truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _check_supported(config)
        self._encode = make_arrow_udf(spark, Encoder(config).encode, "array<int>")
        self._decode = make_arrow_udf(spark, Decoder(config).decode, "string")

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs. Null or empty text returns an empty array."""
        return self._encode(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs, skipping null and unknown IDs. A null array returns an empty string."""
        return self._decode(ids)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [option for option in UNSUPPORTED_TOKEN_OPTIONS if token[option]]
    if model["type"] != "BPE" or steps[-1].get("type") != "ByteLevel":
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("a decoder other than ByteLevel")
    if unsupported:
        raise ValueError("the tokenizer uses " + ", ".join(dict.fromkeys(unsupported)))


class Encoder:
    """Encodes batches of text on the executors."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._letter_of_added = {
            token: chr(FIRST_ADDED_CODE_POINT + i)
            for i, token in enumerate(added_tokens)
        }
        added_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        # Token ID of each character in non-final and word-final position.
        self._symbols = np.full((FIRST_ADDED_CODE_POINT + len(added_tokens), 2), -1)
        for char in CHAR_TO_BYTE:
            self._symbols[ord(char)] = vocab[char], vocab[char + suffix]
        for content, char in self._letter_of_added.items():
            self._symbols[ord(char)] = added_tokens[content]
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocab[u], vocab[v], vocab[u + v]) for u, v in merge_pairs]
        alphabet = np.unique(self._symbols[self._symbols >= 0]).tolist()
        self._automaton = MergeAutomaton(alphabet, merges)
        self._splitter = build_word_splitter(config)
        self._cache = (
            WordCache(self._encode_each) if supports_per_word_encoding(config) else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache is None:
            return self._encode_each(texts)
        return to_list_array(*encode_with_word_cache(texts, self._cache))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        words = Words.of_lists(self._split(texts))
        distinct_words = words.distinct.to_pylist()
        code_points = np.frombuffer("".join(distinct_words).encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(np.fromiter(map(len, distinct_words), np.int64))
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[offsets[1:] - 1] = 1
        ids_by_word = to_list_array(
            *self._automaton.encode(self._symbols[code_points, is_word_end], offsets)
        )
        return to_list_array(*words.joined(ids_by_word))

    def _split(self, texts: pa.Array) -> pa.Array:
        normaliser = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        words, offsets = [], [0]
        for text in texts.to_pylist():
            for i, part in enumerate(self._added_token.split(text)):
                if i % 2:
                    words.append(self._letter_of_added[part])
                elif part:
                    normalised = normaliser.normalize_str(part) if normaliser else part
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalised)
                    ]
            offsets.append(len(words))
        return to_list_array(pa.array(words, pa.string()), np.array(offsets))


class Decoder:
    """Decodes batches of token IDs on the executors by looking up each ID's arc label."""

    def __init__(self, config: dict):
        labels = {
            token_id: label for label, token_id in config["model"]["vocab"].items()
        }
        labels |= {token["id"]: token["content"] for token in config["added_tokens"]}
        # With no decoder configured, the tokenizers library joins the raw labels with spaces.
        self._restores_bytes = config["decoder"] is not None
        to_bytes = _label_to_bytes if self._restores_bytes else str.encode
        token_bytes = [
            to_bytes(labels.get(token_id, "")) for token_id in range(max(labels) + 1)
        ]
        self._labels = pa.array(token_bytes, pa.binary())
        self._is_known = np.array([*map(bool, token_bytes), False])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists, null=-1)
        is_known = (ids >= 0) & self._is_known.take(ids, mode="clip")
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(reduce_rows(np.add, is_known, offsets))
        labels = to_list_array(self._labels.take(ids), offsets)
        if not self._restores_bytes:
            return pc.binary_join(labels, b" ").view(pa.string())
        texts = pc.binary_join(labels, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _label_to_bytes(label: str) -> bytes:
    if all(char in CHAR_TO_BYTE for char in label):
        return bytes(CHAR_TO_BYTE[char] for char in label)
    return label.encode()
