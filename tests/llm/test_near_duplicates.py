import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import near_duplicates
from starloom.llm.jobs import near_duplicate_documents
from starloom.llm.near_duplicates import find_near_duplicate_groups
from starloom.llm.sketching import EMPTY_BIN, Sketcher, compute_similarity_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_words,
    reference_components,
)
from tests.support import assert_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: dict, threshold: str) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    min_jaccard = Fraction(threshold)
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if len(shingle_sets[left] & shingle_sets[right])
        >= min_jaccard * max(1, len(shingle_sets[left] | shingle_sets[right]))
    ]
    components = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_sketch_of_non_empty_set_fills_every_bin(size):
    elements = np.random.default_rng(size).integers(2**63, size=size).astype(np.uint64)
    empty_sketch, filled_sketch = compute_similarity_sketches(
        elements, np.array([0, 0, size]), 128
    )
    assert (empty_sketch == EMPTY_BIN).all() and (filled_sketch != EMPTY_BIN).all()


@pytest.mark.parametrize("size", [4, 40, 800])
def test_sketches_estimate_jaccard_similarity_with_low_variance(size):
    unions = (
        np.random.default_rng(0).integers(2**63, size=(400, size)).astype(np.uint64)
    )
    set_size = 3 * size // 4
    left_sketches, right_sketches = (
        compute_similarity_sketches(sets.ravel(), set_size * np.arange(401), 128)
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.5 * 0.5 / 128)


def test_lsh_bands_meet_target_false_negative_rate():
    sketcher = Sketcher.for_threshold(0.85, 1e-6, 5)
    assert (1 - 0.85**sketcher.bins_per_band) ** sketcher.n_bands <= 1e-6


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs_df = documents(
        spark,
        [
            make_text("a", 100),
            make_text("A", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_rows(find_near_duplicate_groups(docs_df, 0.85), expected)


@pytest.mark.parametrize("threshold, block_size", [("0.85", 1000), ("0.8", 12)])
def test_groups_match_brute_force(spark, as_if_large, threshold, block_size):
    rng = random.Random(block_size)
    variants = [generate_words(rng, 150)]
    shared_prefix = generate_words(rng, 90)
    for _ in range(150):
        variants.append(apply_random_edits(rng, rng.choice(variants), rng.randrange(6)))
    boilerplate = [
        shared_prefix + generate_words(rng, rng.randrange(4, 40)) for _ in range(120)
    ]
    boilerplate += [apply_random_edits(rng, words, 1) for words in boilerplate[:20]]
    texts = [
        *map(" ".join, variants + boilerplate),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), float(threshold), block_size=block_size
    )
    assert_rows(
        groups_df, brute_force_near_duplicates(dict(enumerate(texts)), threshold)
    )


def test_large_near_duplicate_and_boilerplate_groups_skip_tiling(spark, monkeypatch):
    rng, tiled_row_counts = random.Random(1), []
    original = generate_words(rng, 300)
    shared_prefix = generate_words(rng, 80)
    variants = [apply_random_edits(rng, original, 1) for _ in range(600)]
    boilerplate = [
        shared_prefix + [f"own{rng.random()}" for _ in range(25)] for _ in range(600)
    ]
    compare_in_tiles = near_duplicates.compare_in_tiles

    def compare_in_tiles_spy(left, right, *args):
        tiled_row_counts.append(right.where("right_blocks > 1").count())
        return compare_in_tiles(left, right, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_in_tiles_spy)
    docs_df = documents(spark, list(map(" ".join, variants + boilerplate)))
    assert (
        find_near_duplicate_groups(docs_df, block_size=50).where("kept").count() == 601
    )
    assert tiled_row_counts == [0]


def test_handles_long_texts_null_ids_duplicates_and_empty_input(spark):
    words = [f"w{i}" for i in range(100_004)]
    long_text = " ".join(words)
    different_suffix_text = " ".join(words[:60_000] + words[:40_004][::-1])
    docs_df = make_docs_df(
        spark,
        [
            (None, long_text),
            (1, long_text),
            (1, long_text),
            (2, long_text + " x"),
            (3, different_suffix_text),
        ],
    )
    expected = [(1, 100_000, 1, True), (2, 100_001, 1, False), (3, 100_000, 3, True)]
    assert_rows(find_near_duplicate_groups(docs_df), expected)
    assert_rows(find_near_duplicate_groups(documents(spark, [])), [])


def test_groups_match_brute_force_on_stored_corpus(spark, small_dir, stored_texts):
    assert_rows(
        near_duplicate_documents(spark, small_dir),
        brute_force_near_duplicates(stored_texts, "0.85"),
    )
