"""Token ids from the tokenizers library, as a binary column of little-endian 32-bit integers."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, substring
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    to_numpy,
    lengths_to_offsets,
)
from starloom.llm.execution import make_arrow_udf, sanitise_text
from starloom.llm.words import WordCache, Words
from starloom.runtime.settings import require_settings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 1024
# A plain word consists of Latin letters, optionally followed by these marks. U+0130 is excluded
# because its lowercase form ends in a combining dot, which counts as punctuation.
PUNCTUATION_MARKS = '.,;:!?")*#$%&'
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[{PUNCTUATION_MARKS}]*$"
# Latin-1 lowercase letters.
LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def resolve_tokenizer_path(
    name: str = WORD_TOKENIZER, folder: str | None = None
) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR.

    Only the submitting machine needs the file; its content is shipped to the executors.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    require_settings({TOKENIZER_DIR_ENV_VAR: folder})
    return os.path.join(folder, name)


def build_word_splitter(config: dict) -> Tokenizer:
    """Build a tokenizer with the configured normaliser and pre-tokenizer but no vocabulary."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps(config | {"model": empty_model, "added_tokens": []})
    )


def _split(splitter: Tokenizer, text: str) -> list[str]:
    normalised = splitter.normalizer.normalize_str(text)
    return [part for part, _ in splitter.pre_tokenizer.pre_tokenize_str(normalised)]


def _spelling(splitter: Tokenizer) -> dict[int, str]:
    """Map each character in `LOWERCASE_LETTERS` to its normalised, pre-tokenised form."""
    return {
        ord(letter): "".join(_split(splitter, letter)) for letter in LOWERCASE_LETTERS
    }


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether each distinct word can be encoded once and cached.

    The tokenizer must use an end-of-word suffix, fold case, drop whitespace, split letters from
    punctuation, and normalise each lowercase letter the same way regardless of position.
    """
    splitter = build_word_splitter(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if not config["model"].get("end_of_word_suffix"):
        return False
    if not (splitter.normalizer and splitter.pre_tokenizer):
        return False
    if any(
        token.isalpha() or re.search(rf"[\s{PUNCTUATION_MARKS}]", token)
        for token in added_tokens
    ):
        return False
    if _split(splitter, LOWERCASE_LETTERS) != [
        LOWERCASE_LETTERS.translate(_spelling(splitter))
    ]:
        return False
    parts = _split(splitter, f" A  b{PUNCTUATION_MARKS}\t.\nc,\v1\f1\r")
    return parts == ["a", "b", PUNCTUATION_MARKS, ".", "c", ",", "1", "1"]


def encode_with_word_cache(
    texts: pa.Array, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token ids and their offsets, using a per-word cache.

    Plain words are looked up in lowercase without punctuation, so variants share a cache entry.
    """
    words = Words.of(texts)
    is_plain = pc.match_substring_regex(words.distinct, PLAIN_WORD_PATTERN)
    lowercased = pc.if_else(is_plain, pc.ascii_lower(words.distinct), words.distinct)
    content, offsets = flatten_bytes(lowercased)
    letters_end = offsets[:-1] + to_numpy(
        pc.binary_length(pc.ascii_rtrim(words.distinct, PUNCTUATION_MARKS))
    )
    delimited = np.insert(
        content, np.where(to_numpy(is_plain), letters_end, offsets[1:]), ord(" ")
    )
    parts = Words.of(
        to_binary_array(delimited, offsets + np.arange(len(offsets))).view(pa.string())
    )
    return words.joined(to_list_array(*parts.joined(cache.values_of(parts.distinct))))


class _Encoder:
    def __init__(self, path: str, end_id: int):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._cache = None
        if supports_per_word_encoding(config):
            self._cache = WordCache(self._encode_words)
            suffix = config["model"]["end_of_word_suffix"]
            vocab = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [vocab[token] for token in vocab if token.endswith(suffix)]
            ] = True
            base_config = {
                "normalizer": None,
                "pre_tokenizer": {"type": "WhitespaceSplit"},
            }
            self._model = Tokenizer.from_str(
                json.dumps(base_config | {"model": config["model"]})
            )
            self._spelling = _spelling(build_word_splitter(config))

    def token_ids(self, texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._cache:
            ids, offsets = encode_with_word_cache(texts, self._cache)
        else:
            ids, offsets = flatten_lists(self._encode_each(texts.to_pylist()))
        terminated_ids = np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self._end_id
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = self._ids(texts)
        offsets = lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids], np.int64)
        )
        return to_list_array(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_lower = to_numpy(
            pc.match_substring_regex(words, f"^[{LOWERCASE_LETTERS}]+$")
        )
        is_alpha = to_numpy(pc.utf8_is_alpha(words))
        groups = [
            np.flatnonzero(mask) for mask in (is_lower, is_alpha & ~is_lower, ~is_alpha)
        ]
        encoders = (self._encode_small, self._encode_together, self._encode_each)
        parts = [
            encode(to_numpy(words.take(chunk)).tolist())
            for indices, encode in zip(groups, encoders)
            for chunk in np.array_split(indices, 1 + len(indices) // WORDS_PER_CALL)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate(groups), kind="stable")
        )

    def _encode_small(self, words: list[str]) -> pa.Array:
        """Encode lowercase words, skipping the normaliser and pre-tokenizer (half the runtime)."""
        text = " ".join(words).translate(self._spelling)
        return self._by_word(self._model.encode_batch_fast([text])[0].ids, words)

    def _encode_together(self, words: list[str]) -> pa.Array:
        return self._by_word(self._ids([" ".join(words)])[0], words)

    def _by_word(self, all_ids: list[int], words: list[str]) -> pa.Array:
        """Split the ids of concatenated words at end-of-word tokens.

        Encoding many words as one text is cheaper, but splitting needs exactly one end-of-word
        token per word. If the counts differ, fall back to encoding each word separately.
        """
        ids = np.array(all_ids, ID_TYPE)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return to_list_array(ids, np.append(0, word_ends))


def make_token_encoder(
    tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return an Arrow version of `token_ids`, for use inside a task on `sanitise_text` output."""
    return _Encoder(tokenizer_path, end_id).token_ids


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_path: str, end_id: int
) -> Column:
    """Tokenise the full text without adding special tokens, then append `end_id`.

    A null or empty text produces only `end_id`.
    """
    return make_arrow_udf(spark, make_token_encoder(tokenizer_path, end_id), "binary")(
        sanitise_text(text)
    )


def n_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary column."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def slice_token_ids(ids: Column | str, start: Column, length: Column) -> Column:
    """Return `length` token ids from a binary column, beginning at zero-based offset `start`."""
    first_byte = (start * ID_TYPE.itemsize + 1).cast("int")
    return substring(ids, first_byte, (length * ID_TYPE.itemsize).cast("int"))
