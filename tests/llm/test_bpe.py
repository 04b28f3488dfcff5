import hashlib
import json
import random
import string
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.arrays import flatten_lists, to_list_array
from starloom.llm.automaton import MergeAutomaton
from starloom.llm.bpe import AutomatonTokenizer, Decoder, Encoder
from starloom.llm.jobs import bpe_round_trip
from starloom.llm.tokens import resolve_tokenizer_path
from starloom.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose
from tests.support import assert_rows

ALL_SHORT_WORDS = [
    list(word) for length in range(8) for word in product(range(3), repeat=length)
]


def load_tokenizer_definition(name: str) -> dict:
    return json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    definition = load_tokenizer_definition(request.param)
    reference = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return reference, Encoder(definition), Decoder(definition)


def assert_matches_reference_tokenizer(codecs, texts: list[str]) -> None:
    reference, encoder, decoder = codecs
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_reference_merges(word: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        output_tokens = []
        for token in word:
            output_tokens += [token]
            if output_tokens[-2:] == [left, right]:
                output_tokens[-2:] = [merged]
        word = output_tokens
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_on_random_merges(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 25:
        pair = tuple(min(rng.choices(range(3 + len(merges)), k=2)) for _ in "uv")
        merges.setdefault(pair, 3 + len(merges))
    merges = [(*pair, merged) for pair, merged in merges.items()]
    encoded = MergeAutomaton(range(3), merges).encode(
        *flatten_lists(pa.array(ALL_SHORT_WORDS))
    )
    assert to_list_array(*encoded).to_pylist() == [
        apply_reference_merges(word, merges) for word in ALL_SHORT_WORDS
    ]


def test_rejects_merge_with_forward_reference():
    with pytest.raises(ValueError, match="earlier"):
        MergeAutomaton([0, 1], [(3, 0, 2), (0, 1, 3)])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text() | st.text("ab's e\u0301\n1!.»Bİ"), max_size=8))
def test_matches_reference_on_arbitrary_text(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_matches_reference_on_edge_cases_long_texts_and_full_vocabulary(codecs):
    reference = codecs[0]
    decoded_tokens = [
        reference.decode([token]).replace("</w>", "")
        for token in range(reference.get_vocab_size())
    ]
    long_texts = [prose(random.Random(0), 50_000), "".join(decoded_tokens[300:3000])]
    assert_matches_reference_tokenizer(
        codecs,
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *long_texts,
            " ".join(decoded_tokens),
        ],
    )


def test_matches_reference_on_latin_letters_before_punctuation(codecs):
    words = [
        f"{prefix}{chr(code_point)}"
        for prefix in ("", "Ab")
        for code_point in range(0x21, 0x370)
    ]
    assert_matches_reference_tokenizer(
        codecs, [f"{mark} ".join(words) for mark in string.punctuation]
    )


def test_handles_nulls_duplicates_unknown_ids_and_empty_input(spark, library_ids):
    tokenizer = AutomatonTokenizer(spark, resolve_tokenizer_path())
    rows = [(None, "Two cats"), (1, None), (2, "a"), (2, "a")]
    encoded_df = make_docs_df(spark, rows).select("doc_id", tokenizer.encode("text"))
    assert_rows(encoded_df, [(doc_id, library_ids(text)) for doc_id, text in rows])
    ids_df = create_small_df(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert_rows(
        ids_df.select(tokenizer.decode("ids")), [("",), ("",), ("a</w> <|endoftext|>",)]
    )
    assert_rows(documents(spark, []).select(tokenizer.encode("text")), [])


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    definition = load_tokenizer_definition("word_bpe_49k.json")
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        AutomatonTokenizer(spark, str(tmp_path / "random.json"))


def test_round_trip_matches_reference_on_stored_corpus(
    spark, small_dir, stored_texts, library_ids
):
    reference = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, text in stored_texts.items():
        ids = library_ids(text)
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert_rows(bpe_round_trip(spark, small_dir), expected)
