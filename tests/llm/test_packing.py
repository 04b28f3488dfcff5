import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.jobs import packed_pieces
from starloom.llm.packing import minimum_slack_patterns, pack_documents
from starloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose
from tests.support import assert_rows


def validate_and_rebuild_sequences(
    pieces, expected_ids: dict, capacity: int
) -> dict[int, list[int]]:
    """Assert that the pieces cover each token once with no gaps, and return token IDs by sequence."""
    pieces = pieces.collect()
    tokens_covered = Counter()
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == tokens_covered[piece.doc_id]
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        tokens_covered[piece.doc_id] += piece.length
    assert tokens_covered == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert ids and piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        assert (
            piece.offset == len(sequences[piece.sequence_id]) <= capacity - piece.length
        )
        sequences[piece.sequence_id] += ids
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_pattern_includes_longest_piece_and_minimises_slack(lengths):
    remaining = Counter(lengths)
    for pattern in minimum_slack_patterns(remaining, 30):
        for _ in range(pattern.repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                longest + sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            }
            assert pattern.fill == max(total for total in subset_sums if total <= 30)
            assert longest in pattern.counts and Counter(pattern.counts) <= remaining
            remaining -= Counter(pattern.counts)
    assert not remaining


def test_minimum_slack_beats_first_fit_on_billions_of_pieces():
    patterns = minimum_slack_patterns({5: 2 * 10**9, 4: 2 * 10**9, 3: 2 * 10**9}, 12)
    assert patterns == [({5: 1, 4: 1, 3: 1}, 2 * 10**9)]


def test_packs_and_pads_edge_case_and_long_texts(spark, as_if_large, library_ids):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randrange(30)) for _ in range(200)),
    ]
    packing = pack_documents(
        documents(spark, texts), resolve_tokenizer_path(), capacity=100, end_id=2
    )
    expected = {doc_id: [*library_ids(text), 2] for doc_id, text in enumerate(texts)}
    sequences = validate_and_rebuild_sequences(packing.pieces(), expected, 100)
    assert len(sequences) == math.ceil(sum(map(len, expected.values())) / 100)
    for row in packing.sequences(pad_id=7).collect():
        ids = sequences.pop(row.sequence_id)
        padding = [] if len(ids).bit_count() == 1 else [7] * (100 - len(ids))
        assert (row.input_ids, sum(row.lengths)) == (ids + padding, len(ids))
    assert not sequences


@pytest.mark.parametrize("max_slack_share, n_sequences", [(0.01, 36), (1, 60)])
def test_splits_documents_when_slack_exceeds_limit(
    spark, library_ids, max_slack_share, n_sequences
):
    texts = [
        " ".join(random.Random(seed).choices("abcdefg", k=11)) for seed in range(60)
    ]
    packing = pack_documents(
        documents(spark, texts), resolve_tokenizer_path(), 20, 2, max_slack_share
    )
    expected = {doc_id: [*library_ids(text), 2] for doc_id, text in enumerate(texts)}
    sequences = validate_and_rebuild_sequences(packing.pieces(), expected, 20)
    assert len(sequences) == n_sequences
    for row in packing.sequences().collect():
        assert row.input_ids[: sum(row.lengths)] == sequences[row.sequence_id]


@pytest.mark.parametrize("text, length", [("a b c", 4), ("a b c d", 16)])
def test_skips_padding_for_power_of_two_lengths(spark, text, length):
    (row,) = (
        pack_documents(documents(spark, [text]), resolve_tokenizer_path(), 16)
        .sequences()
        .collect()
    )
    assert len(row.input_ids) == length


def test_handles_null_ids_duplicates_and_empty_input(spark, library_ids):
    docs_df = make_docs_df(spark, [(None, "x"), (4, "a b"), (4, "a b"), (9, None)])
    pieces_df = pack_documents(docs_df, resolve_tokenizer_path()).pieces()
    assert (
        len(
            validate_and_rebuild_sequences(
                pieces_df, {4: [*library_ids("a b"), 2], 9: [2]}, 4096
            )
        )
        == 1
    )
    empty_packing = pack_documents(documents(spark, []), resolve_tokenizer_path())
    assert_rows(empty_packing.pieces(), [])
    assert_rows(empty_packing.sequences(), [])


def test_packs_stored_corpus_with_low_padding_overhead(
    spark, small_dir, stored_texts, library_ids
):
    expected = {
        doc_id: [*library_ids(text), 2] for doc_id, text in stored_texts.items()
    }
    sequences = validate_and_rebuild_sequences(
        packed_pieces(spark, small_dir), expected, 4096
    )
    assert len(sequences) <= 1 + math.ceil(sum(map(len, expected.values())) / 4096)
