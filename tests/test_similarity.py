import random
from collections import defaultdict
from itertools import combinations, product
from os.path import commonprefix

import pytest

from starloom.identity import similar_company_names
from starloom.operators.similarity import find_similar_pairs
from starloom.sources.tables import create_small_df
from tests.support import assert_rows, rows_of, run_sql


def brute_force_edit_distance(left: str, right: str, max_distance: int = 2) -> int:
    """Return the edit distance by exhaustive search; results above `max_distance` may be inexact."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right or not max_distance:
        return len(left + right)
    candidates = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(
        brute_force_edit_distance(a, b, max_distance - 1) for a, b in candidates
    )


def brute_force_near_pairs(texts) -> list[tuple]:
    scored_pairs = [
        (a, b, brute_force_edit_distance(a, b))
        for a, b in combinations(sorted(set(texts) - {None}), 2)
    ]
    return [pair for pair in scored_pairs if pair[2] <= 2]


def assert_finds_all_pairs(spark, texts, block_size):
    df = create_small_df(spark, [(text,) for text in texts], "name string")
    assert_rows(
        find_similar_pairs(df, "name", block_size), brute_force_near_pairs(texts)
    )


def add_random_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "Ñ", "🚚", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("block_size", [1, 32])
def test_matches_short_and_empty_strings(spark, block_size):
    texts = [
        "".join(letters) for size in range(8) for letters in product("a🚚", repeat=size)
    ]
    assert_finds_all_pairs(spark, [None, "a", *texts], block_size)


@pytest.mark.parametrize("block_size", [2, 32])
def test_matches_typos_at_any_position_and_string_length(spark, block_size):
    rng = random.Random(11)
    base_texts = [
        "".join(rng.choices("abÑ🚚 ", k=size)) for size in (5, 6, 7, 13, 31, 64, 2000)
    ]
    texts = [
        *base_texts,
        *[add_random_typos(text, rng) for text in base_texts for _ in range(30)],
    ]
    assert_finds_all_pairs(spark, texts, block_size)


def test_matches_isolated_pairs_with_edits_at_any_two_positions(spark):
    rng, expected = random.Random(17), []
    for _ in range(3000):
        runs = [chr(rng.randrange(0x100, 0x3000)) * rng.randint(1, 4) for _ in range(8)]
        text = "".join(runs)
        expected += brute_force_near_pairs([text, add_random_typos(text, rng)])
    df = create_small_df(
        spark, [(text,) for pair in expected for text in pair[:2]], "name string"
    )
    assert_rows(find_similar_pairs(df, "name", block_size=0), expected)


@pytest.mark.parametrize("repeats", [1, 80])
def test_matches_names_with_long_common_prefix(spark, as_if_large, repeats):
    rng = random.Random(13)
    prefix = "EMPRESA DE TRANSPORTES " * repeats
    texts = [f"{prefix}{rng.randrange(30_000)} S.A.C." for _ in range(400)]
    assert_finds_all_pairs(spark, texts, block_size=8)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_similar_company_names_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tax_ids = defaultdict(set)
    for name, ruc in rows_of(
        run_sql("SELECT DISTINCT razon_social, ruc FROM registry", data_dir)
    ):
        tax_ids[name] |= {ruc} - {None}
    expected = [
        (a, b, distance, bool(tax_ids[a] & tax_ids[b]))
        for a, b, distance in brute_force_near_pairs(tax_ids)
    ]
    assert_rows(similar_company_names(spark, data_dir), expected)
