import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import repeats
from starloom.llm.arrays import flatten_bytes, gather_binary_slices
from starloom.llm.execution import materialize_with_cleanup
from starloom.llm.jobs import repeated_passages
from starloom.llm.prefix_free import parse_phrases, sort_suffixes
from starloom.llm.repeats import remove_repeats
from starloom.runtime.session import temporary_defaults
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose
from tests.support import assert_rows, rows_of

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"banana", b"\xff"]), max_size=40
)


def brute_force_remove_repeats(texts: dict, depth: int = 50) -> dict:
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        ngrams = [content[i : i + depth] for i in range(len(content) - depth + 1)]
        covered = [False] * len(content)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                covered[i : i + depth] = [True] * depth
        seen.update(ngrams)
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(content)), covered.__getitem__)
            if is_dup
        ]
        retained = bytes(byte for byte, is_dup in zip(content, covered) if not is_dup)
        results[doc_id] = (retained, [(run[0], run[-1] + 1) for run in runs])
    return results


def run_repeat_removal(docs_df, *args, **kwargs) -> dict:
    rows = remove_repeats(docs_df, *args, **kwargs).collect()
    results = {
        row.document.doc_id: (bytes(row.kept), list(map(tuple, row.spans)))
        for row in rows
    }
    assert len(results) == len(rows)
    return results


def generate_overlapping_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts that mix random words with slices of a few shared passages."""
    rng = random.Random(seed)
    passages = [prose(rng, 40, syllables="ké lo ñi ne su") for _ in range(4)] + [
        "na " * 60
    ]

    def generate_fragment() -> str:
        start = rng.choice([0, rng.randrange(80)])
        excerpt = rng.choice(passages)[start : start + rng.randrange(30, 130)]
        return excerpt + prose(rng, rng.randrange(6))

    return [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(n_texts)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(REPETITIVE_CHUNKS.map(b"".join), max_size=6),
    st.sampled_from([12, 13, 20, 50]),
)
def test_combined_suffix_arrays_match_sorted_corpus_suffixes(texts, depth):
    content, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    parsed = parse_phrases(content, offsets, depth)
    excerpts = gather_binary_slices(
        content, parsed.start, parsed.n_suffixes + depth - 1
    )
    order = sort_suffixes(excerpts, parsed.length, depth)
    actual = [
        content[i : i + depth].tobytes()
        for i in parsed.start[order.occurrence] + order.skipped
    ]

    expected = sorted(
        t[i : i + depth] for t in texts for i in range(len(t) - depth + 1)
    )
    assert actual == expected
    assert order.is_new.tolist() == [
        curr != prev for curr, prev in zip(actual, [None, *actual])
    ]
    assert len(set(zip(actual, parsed.key[order.occurrence]))) == len(set(actual))


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    passage = prose(random.Random(1), 30)[:50]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:49]})",
        passage[25:],
        passage[:25],
    ]
    assert run_repeat_removal(documents(spark, texts)) == {
        0: (texts[0].encode(), []),
        1: (b"[]", [(1, 51)]),
        **{doc_id: (texts[doc_id].encode(), []) for doc_id in (2, 3, 4)},
    }


@pytest.mark.parametrize("depth, crowd", [(50, 10_000), (50, 3), (21, 10)])
def test_repeats_match_brute_force(spark, as_if_large, depth, crowd):
    texts = [
        *generate_overlapping_texts(depth + crowd, 150),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts)
    )
    actual = run_repeat_removal(
        make_docs_df(spark, texts_by_id.items()), depth, crowd=crowd
    )
    assert actual == brute_force_remove_repeats(texts_by_id, depth)


def test_very_long_and_periodic_texts(spark):
    long_text = prose(random.Random(2), 60_000)
    texts = [
        long_text,
        "z" * 200_000,
        "x" + long_text[1000:-1000] + "y",
        "z" * 300_000 + "!",
    ]
    actual = run_repeat_removal(documents(spark, texts))
    assert [actual[doc_id][0].decode() for doc_id in range(4)] == [
        *texts[:2],
        "xy",
        "!",
    ]


def test_skewed_trigger_key_is_spread_across_shards():
    rng = random.Random(3)
    prefix = prose(rng, 20)
    content = pa.array(
        [f"{prefix}{rng.random()}{prose(rng, 9)}".encode() for _ in range(2000)]
    )
    parsed = parse_phrases(*flatten_bytes(content), 50)
    keys = np.unique(parsed.key[parsed.text_no == 0].astype(np.int32))
    batch = pa.record_batch(
        {"doc_id": range(2000), "content": content, "shared": [keys] * 2000}
    )

    def get_max_shard_size(skewed_keys) -> int:
        excerpts = pa.Table.from_batches(repeats._excerpts(50, skewed_keys, [batch]))
        return np.unique(excerpts["shard"], return_counts=True)[1].max()

    assert get_max_shard_size(keys[:0]) > 1900
    assert get_max_shard_size(keys) < 50


def test_task_output_is_independent_of_input_order(spark, monkeypatch):
    docs_df = documents(spark, generate_overlapping_texts(7, 40)).coalesce(1)
    outputs = []
    map_batches = repeats.map_batches

    def map_batches_spy(df, func, schema):
        result_df = map_batches(df, func, schema)
        if schema != repeats.SPAN_SCHEMA:
            outputs.append(rows_of(result_df))
        return result_df

    monkeypatch.setattr(repeats, "map_batches", map_batches_spy)
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        for ascending in (True, False):
            remove_repeats(
                materialize_with_cleanup(
                    docs_df.sortWithinPartitions("doc_id", ascending=ascending)
                )
            )
    assert outputs[:2] == outputs[2:]


def test_shard_can_span_batches():
    texts = dict(enumerate(generate_overlapping_texts(4, 60)))
    content = pa.array([text.encode() for text in texts.values()])
    all_keys = np.unique(
        parse_phrases(*flatten_bytes(content), 50).key.astype(np.int32)
    )
    batches = [
        pa.record_batch(
            {"doc_id": [n], "content": content[n : n + 1], "shared": [all_keys]}
        )
        for n in reversed(texts)
    ]
    excerpts = pa.Table.from_batches(
        repeats._excerpts(50, all_keys[:0], batches)
    ).sort_by("shard")
    spans = pa.Table.from_batches(
        repeats._find_covered_spans(50, excerpts.to_batches(3))
    ).to_pylist()
    covered = {(s["doc_id"], i) for s in spans for i in range(s["start"], s["end"])}
    expected = brute_force_remove_repeats(texts).items()
    assert covered == {
        (n, i) for n, (_, runs) in expected for run in runs for i in range(*run)
    }


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = prose(random.Random(5), 20)
    docs_df = documents(spark, [f"aé{passage}éb", f"c©{passage}èd"])
    assert run_repeat_removal(docs_df)[1][0] == b"c\xc2\xa8d"
    assert run_repeat_removal(docs_df, whole_characters=True)[1][0] == b"cd"


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    passage = prose(random.Random(6), 20)
    docs_df = make_docs_df(
        spark, [(None, passage), (1, passage), (1, passage), (2, passage), (2, "")]
    )
    assert run_repeat_removal(docs_df) == {
        1: (passage.encode(), []),
        2: (b"", [(0, len(passage))]),
    }
    assert run_repeat_removal(documents(spark, [])) == {}


def test_stored_corpus_matches_brute_force(spark, small_dir, stored_texts):
    expected = []
    for doc_id, (retained, runs) in brute_force_remove_repeats(stored_texts).items():
        n_bytes = len(stored_texts[doc_id].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((doc_id, n_bytes, n_bytes - len(retained), len(runs), digest))
    assert_rows(repeated_passages(spark, small_dir), expected)


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    df = remove_repeats(documents(spark, ["some words"])).where("size(spans) = 0")
    assert (
        df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    )
