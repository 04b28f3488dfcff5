"""On-disk storage for a tokenised corpus, entropy-coded and sorted by ascending doc_id.

    FOLDER/frequencies.parquet             frequency table shared by all blocks
    FOLDER/blocks.parquet/first_token=N/   one file of consecutive blocks; names sort in doc order

Each row of a block file holds one rANS block of whole documents, with its index: `start` (its token
offset in the corpus), first_doc_id, last_doc_id, and the doc_ids and lengths of its documents.
Parquet is only the container. It provides atomic commits on any storage Spark can write to, splits
for parallel decoding, and statistics that let readers skip to the requested documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starloom.llm.arrays import (
    batch_slices_by_size,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_numpy,
    lengths_to_offsets,
)
from starloom.llm.execution import (
    Batches,
    map_batches,
    sanitise_text,
    materialize_with_cleanup,
)
from starloom.llm.rans import FrequencyTable, decode_block, encode_block
from starloom.llm.rows import select_texts_by_id
from starloom.llm.tokens import ID_TYPE, make_token_encoder
from starloom.runtime.scratch import scratch_scope
from starloom.sources.tables import read_table, create_small_df, table_path, write_table

BLOCKS, FREQUENCIES = "blocks", "frequencies"
INDEX_SCHEMA = (
    "first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>"
)
RAW_BLOCK_SCHEMA = f"range_no long, start long, n_tokens long, {INDEX_SCHEMA}, ids binary, counts array<long>"
BLOCK_SCHEMA = f"start long, {INDEX_SCHEMA}, block binary, first_token string"
# Multi-megabyte rows need small row groups and a size check after every row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenise every document, append `end_id`, and write a new store in `folder`.

    Token frequencies are counted over the whole corpus. A block holds at most `block_ids` tokens,
    or a single longer document. A null or empty text is stored as `end_id` alone, and empty input
    produces an empty store. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("text", sanitise_text("text"))
    )
    encoder = spark.sparkContext.broadcast(make_token_encoder(tokenizer_path, end_id))
    tokenise = partial(_build_raw_blocks, encoder, block_ids)
    with scratch_scope(spark):
        # Range boundaries are sampled, so materialize the partitions before counting their tokens.
        raw_blocks = materialize_with_cleanup(
            map_batches(sorted_docs, tokenise, RAW_BLOCK_SCHEMA),
            LARGE_ROW_PARQUET_OPTIONS,
        )
        table = _build_frequency_table(raw_blocks)
        rows = zip(table.ids.tolist(), table.frequencies.tolist())
        frequencies = create_small_df(spark, rows, "token_id long, frequency long")
        write_table(frequencies.coalesce(1), folder, FREQUENCIES)
        blocks = _with_corpus_offsets(
            raw_blocks.where(col("range_no").isNotNull()).drop("counts")
        )
        (
            map_batches(blocks, partial(_encode_blocks, table), BLOCK_SCHEMA)
            .sortWithinPartitions("first_token", "start")
            .write.options(compression="none", **LARGE_ROW_PARQUET_OPTIONS)
            .partitionBy("first_token")
            .parquet(table_path(folder, BLOCKS))
        )


def _build_raw_blocks(encoder: Broadcast, block_ids: int, batches: Batches) -> Batches:
    """Yield uncompressed token blocks whose `start` is relative to their range partition.

    Ids use the smallest dtype that fits. Each partition ends with a row holding only its `counts`.
    """
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    totals = np.zeros(0, np.int64)
    for batch in batches:
        doc_ids = to_numpy(batch["doc_id"])
        content, byte_offsets = flatten_bytes(encoder.value(batch["text"]))
        ids = content.view(ID_TYPE)
        offsets = byte_offsets // ID_TYPE.itemsize
        totals = _add_counts(totals, np.bincount(ids))
        min_dtype = np.min_scalar_type(len(totals) - 1).newbyteorder("<")
        lengths = np.diff(offsets)
        bounds = np.array(
            [0, *(block.stop for block in batch_slices_by_size(lengths, block_ids))]
        )
        blocks = pa.record_batch(
            {
                "range_no": np.full(len(bounds) - 1, partition_id),
                "start": token_offset + offsets[bounds[:-1]],
                "n_tokens": np.diff(offsets[bounds]),
                "first_doc_id": doc_ids[bounds[:-1]],
                "last_doc_id": doc_ids[bounds[1:] - 1],
                "doc_ids": to_list_array(doc_ids, bounds),
                "lengths": to_list_array(lengths, bounds),
                "ids": to_binary_array(ids.astype(min_dtype), offsets[bounds]),
                "counts": pa.nulls(len(bounds) - 1, pa.list_(pa.int64())),
            }
        )
        yield blocks
        token_offset += len(ids)
    if token_offset:
        yield pa.RecordBatch.from_pylist([{"counts": totals}], blocks.schema)


def _build_frequency_table(raw_blocks: DataFrame) -> FrequencyTable:
    """Sum token counts across partitions. Collects one row per token id to the driver."""
    counts = (
        map_batches(
            raw_blocks.select("counts").dropna(),
            _sum_token_counts,
            "token_id long, n long",
        )
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("token_id")
    )
    return FrequencyTable.from_counts(
        to_numpy(counts["token_id"]), to_numpy(counts["n"])
    )


def _sum_token_counts(batches: Batches) -> Batches:
    totals = np.zeros(0, np.int64)
    for row in _iter_single_rows(batches):
        totals = _add_counts(totals, to_numpy(row["counts"].flatten()))
    used_ids = np.flatnonzero(totals)
    yield pa.record_batch({"token_id": used_ids, "n": totals[used_ids]})


def _add_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two count arrays indexed by token id, zero-padding the shorter one."""
    size = max(len(left), len(right))
    return np.pad(left, (0, size - len(left))) + np.pad(right, (0, size - len(right)))


def _with_corpus_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Convert `start` to a corpus-wide offset. Collects one row per partition to the driver."""
    partition_sizes = dict(
        sorted(raw_blocks.groupBy("range_no").agg(F.sum("n_tokens")).collect())
    )
    offset_rows = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets = create_small_df(
        raw_blocks.sparkSession, offset_rows, "range_no long, shift long"
    )
    joined = raw_blocks.join(broadcast(offsets), "range_no")
    return joined.withColumn("start", col("start") + col("shift"))


def _encode_blocks(table: FrequencyTable, batches: Batches) -> Batches:
    """Encode each block and label each run of consecutive blocks with its first token offset."""
    run_start = expected_start = None
    for row in _iter_single_rows(batches):
        start = row["start"][0].as_py()
        n_tokens = row["n_tokens"][0].as_py()
        run_start = run_start if start == expected_start else start
        expected_start = start + n_tokens
        content, _ = flatten_bytes(row["ids"])
        block = encode_block(content.view(f"<u{len(content) // n_tokens}"), table)
        yield (
            row.select(["start", "first_doc_id", "last_doc_id", "doc_ids", "lengths"])
            .append_column("block", pa.array([block], pa.binary()))
            .append_column("first_token", pa.array([f"{run_start:019}"]))
        )


def _iter_single_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def read_token_store(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Decode a store, or a range of its documents, block by block in parallel.

    Returns doc_id, start (the document's token offset in the corpus) and ids (little-endian 32-bit
    integers). A corrupt block fails the job.
    """
    frequencies = read_table(spark, folder, FREQUENCIES).toArrow().sort_by("token_id")
    table = FrequencyTable(
        to_numpy(frequencies["token_id"]), to_numpy(frequencies["frequency"])
    )
    blocks = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(table_path(folder, BLOCKS))
        .where(
            (col("last_doc_id") >= first_doc_id) & (col("first_doc_id") <= last_doc_id)
        )
        .select("start", "doc_ids", "lengths", "block")
    )
    decode = partial(_decode_blocks, table, first_doc_id, last_doc_id)
    return map_batches(blocks, decode, "doc_id long, start long, ids binary")


def _decode_blocks(
    table: FrequencyTable, first_id: int, last_id: int, batches: Batches
) -> Batches:
    for row in _iter_single_rows(batches):
        doc_ids = to_numpy(row["doc_ids"].flatten())
        start_idx = doc_ids.searchsorted(first_id)
        end_idx = doc_ids.searchsorted(last_id, "right")
        offsets = lengths_to_offsets(to_numpy(row["lengths"].flatten()))[
            start_idx : end_idx + 1
        ]
        ids = decode_block(
            row["block"][0].as_py(), table, int(offsets[0]), int(offsets[-1])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start_idx:end_idx],
                "start": row["start"][0].as_py() + offsets[:-1],
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }
        )
