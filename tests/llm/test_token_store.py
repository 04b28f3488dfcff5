import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import rans
from starloom.llm.__main__ import main
from starloom.llm.jobs import stored_token_ids
from starloom.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from starloom.llm.token_store import read_token_store, write_token_store
from starloom.llm.tokens import (
    LOWERCASE_LETTERS,
    make_token_encoder,
    token_ids,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose
from tests.support import assert_rows

SKEWED_IDS = np.minimum(np.random.default_rng(0).zipf(1.2, 1_300_000), 50_000).astype(
    "<u4"
)


def build_frequency_table(ids: np.ndarray) -> FrequencyTable:
    return FrequencyTable.from_counts(*np.unique(ids, return_counts=True))


def in_store_order(ids_by_doc: dict) -> list[tuple]:
    rows, start = [], 0
    for doc_id, ids in sorted(ids_by_doc.items()):
        rows.append((doc_id, start, np.array([*ids, 1], "<u4").tobytes()))
        start += len(ids) + 1
    return rows


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=40), st.integers(1, 60))
def test_block_encoding_round_trips(values, repeats):
    ids = np.array(values * repeats, "<u4")
    table = build_frequency_table(ids)
    assert decode_block(encode_block(ids, table), table).tolist() == ids.tolist()


def test_encoded_block_size_is_close_to_entropy():
    counts = np.unique(SKEWED_IDS, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / counts.sum())).sum() / 8
    assert (
        len(encode_block(SKEWED_IDS, build_frequency_table(SKEWED_IDS)))
        < 1.03 * entropy_bytes
    )


def test_checkpoints_allow_independent_segment_decoding():
    table = build_frequency_table(SKEWED_IDS)
    block = encode_block(SKEWED_IDS, table)
    assert np.array_equal(decode_block(block, table), SKEWED_IDS)
    # Corrupt the first segment's encoded words, then recompute the block checksum so it passes.
    body = block[:100_000] + bytes(8) + block[100_008 : -rans.TRAILER.size]
    corrupted = body + rans.TRAILER.pack(zlib.crc32(body))
    assert np.array_equal(
        decode_block(corrupted, table, 600_000, 1_100_000),
        SKEWED_IDS[600_000:1_100_000],
    )
    with pytest.raises(CorruptBlockError, match="segment"):
        decode_block(corrupted, table, 0, 10)


def test_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    ids = SKEWED_IDS[:3000]
    table = build_frequency_table(ids)
    block = encode_block(ids, table)
    for corrupted in (
        block[:-1],
        b"",
        block[:50] + bytes([block[50] ^ 1]) + block[51:],
    ):
        with pytest.raises(CorruptBlockError, match="checksum"):
            decode_block(corrupted, table)
    with pytest.raises(CorruptBlockError, match="table"):
        decode_block(block, build_frequency_table(ids[:100]))
    with pytest.raises(ValueError, match="lacks"):
        encode_block(np.array([99_999], "<u4"), table)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    result_df = documents(spark, EDGE_CASE_TEXTS).select(
        "text", token_ids(spark, "text", resolve_tokenizer_path(name), 5)
    )
    for text, ids in result_df.collect():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, 5]


@pytest.fixture(scope="module")
def encode_batch():
    return make_token_encoder(resolve_tokenizer_path(), 5)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text(LOWERCASE_LETTERS + "     \n'.AÉœ\u0301", max_size=40), min_size=1
    )
)
def test_lowercase_word_ids_match_reference_tokenizer(encode_batch, library_ids, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode_batch(pa.array(texts)).tolist()
    ]
    assert actual == [[*library_ids(text), 5] for text in texts]


def test_store_supports_full_and_range_reads(spark, as_if_large, tmp_path, library_ids):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000),
        *(prose(rng, rng.randrange(80)) for _ in range(150)),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    write_token_store(
        make_docs_df(spark, texts_by_id.items()),
        str(tmp_path),
        resolve_tokenizer_path(),
        1,
        600,
    )
    expected = in_store_order(
        {doc_id: library_ids(text) for doc_id, text in texts_by_id.items()}
    )
    assert_rows(read_token_store(spark, str(tmp_path)), expected)
    expected_in_range = [row for row in expected if -90 <= row[0] <= 130]
    assert_rows(read_token_store(spark, str(tmp_path), -90, 130), expected_in_range)

    files = sorted(Path(tmp_path, "blocks.parquet").glob("*/*.parquet"))
    blocks = [
        ids
        for file in files
        for ids in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert sum(blocks, []) == sorted(texts_by_id)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tmp_path, library_ids):
    docs_df = make_docs_df(spark, [(None, "x"), (4, "a"), (4, "b"), (9, None)])
    write_token_store(docs_df, f"{tmp_path}/some", resolve_tokenizer_path())
    assert_rows(
        read_token_store(spark, f"{tmp_path}/some"),
        in_store_order({4: library_ids("b"), 9: []}),
    )
    write_token_store(
        documents(spark, []), f"{tmp_path}/none", resolve_tokenizer_path()
    )
    assert_rows(read_token_store(spark, f"{tmp_path}/none"), [])


@pytest.mark.parametrize("end_id", [255, 256, 65_535, 65_536])
def test_ids_at_integer_width_boundaries_round_trip(spark, tmp_path, end_id):
    write_token_store(
        documents(spark, ["", None]), str(tmp_path), resolve_tokenizer_path(), end_id
    )
    ids = end_id.to_bytes(4, "little")
    assert_rows(read_token_store(spark, str(tmp_path)), [(0, 0, ids), (1, 1, ids)])


def test_stored_corpus_round_trips(spark, small_dir, stored_texts, library_ids):
    rows = in_store_order(
        {doc_id: library_ids(text) for doc_id, text in stored_texts.items()}
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in rows
    ]
    assert_rows(stored_token_ids(spark, small_dir), expected)


def test_cli_writes_token_store_alongside_job_result(spark, small_dir, tmp_path):
    main(["stored_token_ids", "--tables", small_dir, "--output", str(tmp_path)])
    output_tables = {path.stem for path in tmp_path.iterdir()}
    assert output_tables == {"blocks", "frequencies", "stored_token_ids"}
