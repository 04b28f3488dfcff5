"""Cross-document exact substring deduplication using suffix arrays over a prefix-free parse.

1. Parse all texts (see `prefix_free`) and shuffle only the trigger fingerprints. A phrase whose
   closing trigger appears in no other document cannot be part of a duplicate substring.
2. Shard the remaining phrases, the repetitive part of the corpus, by closing trigger. Sort each
   shard's suffixes into corpus order so that equal prefixes are adjacent. This step compares the
   actual bytes, so hash collisions cannot affect the result.
3. Join the duplicate spans back to their documents and remove them.

To prevent data skew from common text, identical texts are parsed once, each batch emits each
trigger and excerpt only once, and the suffixes of a hot trigger are sharded by their full prefix
instead.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
    gather_binary_slices,
)
from starloom.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    materialize_with_cleanup,
)
from starloom.llm.prefix_free import (
    MIN_DEPTH,
    Parse,
    max_gap,
    parse_phrases,
    sort_suffixes,
)
from starloom.llm.rows import deduplicate_by_id, exclude_ids

TRIGGERS_PER_BUCKET = 1 << 20
# Broadcast at most this many of the hottest triggers. The list affects load balance, not results.
MAX_HOT_TRIGGERS = 1 << 20
TRIGGER_SCHEMA = (
    "bucket long, fingerprints array<int>, doc_ids array<long>, "
    "counts array<int>, is_shared array<boolean>"
)
EXCERPT_SCHEMA = "shard int, excerpt binary, phrase_length int, n_bytes int, doc_id long, starts array<int>"
SPAN_SCHEMA = "doc_id long, start int, end int"
REMOVAL_RESULT_TYPE = "struct<kept: binary, spans: array<struct<start: int, end: int>>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    crowd: int = 10_000,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur in a document with a smaller id.

    Returns one row per document: `document`, a struct of the input row; `kept`, the remaining
    bytes; and `spans`, the maximal removed ranges as byte offsets (start, end). Matching uses the
    original UTF-8 bytes of every text. With `whole_characters`, partially covered characters are
    removed entirely, so `kept` is valid UTF-8. A trigger that occurs more than `crowd` times is
    treated as a hot key.

    Repeats within a single document are preserved. Null texts are treated as empty, and texts
    shorter than `min_bytes` are unchanged. Rows with a null id are dropped, and rows that share
    an id are deduplicated, keeping the greatest text.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    docs = deduplicate_by_id(docs, "doc_id", "text").select(
        struct("*").alias("document")
    )
    doc_id = col("document.doc_id").cast("long").alias("doc_id")
    content = coalesce(col("document.text").cast("binary"), lit(b"")).alias("content")
    spans = _find_repeated_spans(docs.select(doc_id, content), min_bytes, crowd)
    removal_udf = make_arrow_udf(
        docs.sparkSession, partial(_remove_spans, whole_characters), REMOVAL_RESULT_TYPE
    )
    # Mark as nondeterministic so a filter on the result won't rerun it in a second Python worker.
    removal_result = removal_udf.asNondeterministic()(
        content, "spans.start", "spans.end"
    )
    return (
        docs.select(doc_id, "document")
        .join(spans.hint("shuffle_hash"), "doc_id", "left")
        .select("document", removal_result.alias("cut"))
        .select("document", "cut.*")
    )


def _find_repeated_spans(texts: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Return the duplicate spans grouped by doc_id. Spans may overlap."""
    duplicates, n_bytes = _find_exact_duplicates(texts, depth)
    originals = exclude_ids(texts, duplicates.select("doc_id"))
    triggers = materialize_with_cleanup(
        _find_shared_triggers(originals, n_bytes, depth, crowd)
    )
    hot_triggers = triggers.where(col("doc_id").isNull()).orderBy(
        desc("count"), "fingerprint"
    )
    hot_fingerprints = to_numpy(
        hot_triggers.limit(MAX_HOT_TRIGGERS).toArrow()["fingerprint"]
    )
    shared_triggers = (
        triggers.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(collect_list("fingerprint").alias("shared"))
    )
    candidates = _with_deterministic_batches(texts.join(shared_triggers, "doc_id"))
    shards = (
        map_batches(
            candidates, partial(_excerpts, depth, hot_fingerprints), EXCERPT_SCHEMA
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    spans = materialize_with_cleanup(
        map_batches(shards, partial(_find_covered_spans, depth), SPAN_SCHEMA)
    ).union(duplicates)
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _with_deterministic_batches(texts: DataFrame) -> DataFrame:
    """Sort partitions so task retries see the same batches, which determine the shuffle keys."""
    return texts.sortWithinPartitions("doc_id")


def _find_exact_duplicates(texts: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return one span per duplicate of an earlier text, and the total bytes of distinct texts."""
    digest = unhex(sha2("content", 256)).alias("digest")
    full_span = (lit(0).alias("start"), octet_length("content").alias("end"))
    digests = materialize_with_cleanup(
        texts.select("doc_id", *full_span, digest).where(col("end") >= depth)
    )
    originals = materialize_with_cleanup(
        digests.groupBy("digest", "end").agg(F.min("doc_id").alias("doc_id"))
    )
    duplicates = digests.drop("digest").join(originals, "doc_id", "left_anti")
    return (
        materialize_with_cleanup(duplicates),
        originals.agg(F.sum("end")).first()[0] or 0,
    )


def _find_shared_triggers(
    texts: DataFrame, n_bytes: int, depth: int, crowd: int
) -> DataFrame:
    """Return the fingerprints each document shares with another, plus counts for hot triggers."""
    n_buckets = math.ceil(2 * (n_bytes + 1) / max_gap(depth) / TRIGGERS_PER_BUCKET)
    n_buckets = max(n_buckets, texts.sparkSession.sparkContext.defaultParallelism)

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        return _classify_bucket_triggers(bucket, crowd)

    assign_buckets = partial(_bucket_triggers, depth, n_buckets)
    return (
        map_batches(_with_deterministic_batches(texts), assign_buckets, TRIGGER_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(classify_bucket, "doc_id long, fingerprint int, count long")
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32)


def _bucket_triggers(depth: int, n_buckets: int, batches: Batches) -> Batches:
    """Emit one entry per (document, trigger) pair, grouped by hash bucket.

    A trigger's first entry in a batch carries the batch's total count to the trigger's bucket. The
    other entries are already known to be shared, so they are bucketed by doc_id.
    """
    for batch in batches:
        phrases = parse_phrases(*flatten_bytes(batch["content"]), depth)
        order = np.argsort(phrases.key, kind="stable")
        keys = phrases.key[order]
        text_idx = phrases.text_no[order]
        entries = np.flatnonzero(run_start_mask(keys, text_idx))
        keys = keys[entries]
        doc_ids = to_numpy(batch["doc_id"])[text_idx[entries]]
        key_offsets = run_offsets(keys)
        key_starts = key_offsets[:-1]
        counts = np.zeros(len(entries), np.int32)
        counts[key_starts] = np.diff(np.append(entries[key_starts], len(order)))
        is_shared = np.repeat(np.diff(key_offsets) > 1, np.diff(key_offsets))
        shuffle_keys = mix64(doc_ids.astype(np.uint64))
        shuffle_keys[key_starts] = keys[key_starts]
        buckets = (shuffle_keys >> np.uint64(32)) % np.uint64(n_buckets)
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        offsets = run_offsets(buckets[order])
        yield pa.record_batch(
            {
                "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
                "fingerprints": to_list_array(_fingerprints(keys)[order], offsets),
                "doc_ids": to_list_array(doc_ids[order], offsets),
                "counts": to_list_array(counts[order], offsets),
                "is_shared": to_list_array(is_shared[order], offsets),
            }
        )


def _classify_bucket_triggers(bucket: pa.Table, crowd: int) -> pa.Table:
    def flatten_column(name: str) -> np.ndarray:
        return flatten_lists(bucket[name])[0]

    encoded = pc.dictionary_encode(pa.array(flatten_column("fingerprints")))
    codes = to_numpy(encoded.indices)
    distinct = to_numpy(encoded.dictionary)
    is_shared = flatten_column("is_shared") | (np.bincount(codes)[codes] > 1)
    totals = np.bincount(codes, flatten_column("counts")).astype(np.int64)
    shared = {
        "doc_id": flatten_column("doc_ids")[is_shared],
        "fingerprint": distinct[codes[is_shared]],
    }
    hot = {"fingerprint": distinct[totals > crowd], "count": totals[totals > crowd]}
    return pa.concat_tables(
        [pa.table(shared), pa.table(hot)], promote_options="default"
    )


class _ParsedBatch:
    """Holds a batch's texts and builds `EXCERPT_SCHEMA` rows from them."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        self.content, self.offsets = flatten_bytes(batch["content"])
        self._doc_ids = to_numpy(batch["doc_id"])
        self._depth = depth

    def _excerpts(self, phrases: Parse) -> pa.Array:
        return gather_binary_slices(
            self.content, phrases.start, phrases.n_suffixes + self._depth - 1
        )

    def is_copy(self, phrases: Parse) -> np.ndarray:
        return _is_duplicate_excerpt(
            self._excerpts(phrases), self._doc_ids[phrases.text_no]
        )

    def rows(self, phrases: Parse, is_duplicate: np.ndarray) -> list[pa.RecordBatch]:
        """Build a row per (document, excerpt). Duplicates are fully covered and carry no bytes."""
        doc_ids = self._doc_ids[phrases.text_no]
        keys = np.where(is_duplicate, mix64(doc_ids.astype(np.uint64)), phrases.key)
        columns = {
            "shard": _fingerprints(keys),
            "excerpt": pc.if_else(is_duplicate, None, self._excerpts(phrases)),
            "phrase_length": np.where(is_duplicate, 0, phrases.length).astype(np.int32),
            "n_bytes": (phrases.n_suffixes + self._depth - 1).astype(np.int32),
            "doc_id": doc_ids,
        }
        starts = (phrases.start - self.offsets[phrases.text_no]).astype(np.int32)
        grouped = pa.table(columns | {"start": starts}).group_by(
            list(columns), use_threads=False
        )
        aggregated = grouped.aggregate([("start", "list")])
        return (
            aggregated.rename_columns({"start_list": "starts"})
            .combine_chunks()
            .to_batches()
        )


def _is_duplicate_excerpt(excerpts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the excerpts that also appear in the input with a smaller doc_id."""
    codes = to_numpy(pc.dictionary_encode(excerpts).indices)
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _excerpts(depth: int, crowded: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        texts = _ParsedBatch(batch, depth)
        for phrases in _iter_shared_phrases(
            parse_phrases(texts.content, texts.offsets, depth), batch["shared"]
        ):
            is_duplicate = texts.is_copy(phrases)
            needs_split = np.isin(_fingerprints(phrases.key), crowded) & ~is_duplicate
            yield from texts.rows(
                phrases.where(~needs_split), is_duplicate[~needs_split]
            )
            if needs_split.any():
                suffixes = phrases.where(needs_split).suffix_by_suffix(
                    texts.content, depth
                )
                yield from texts.rows(suffixes, texts.is_copy(suffixes))


def _iter_shared_phrases(
    phrases: Parse, shared: pa.Array, chunk_size: int = 1 << 16
) -> Iterator[Parse]:
    """Yield bounded chunks of phrases whose closing trigger is in their text's `shared` list."""

    def pack_keys(text_idx: np.ndarray, fingerprints: np.ndarray) -> pa.Array:
        return pa.array(text_idx << 32 | fingerprints.view(np.uint32))

    fingerprints, offsets = flatten_lists(shared)
    phrase_keys = pack_keys(phrases.text_no, _fingerprints(phrases.key))
    matches = np.flatnonzero(
        to_numpy(
            pc.is_in(
                phrase_keys, pack_keys(offsets_to_row_indices(offsets), fingerprints)
            )
        )
    )
    return (
        phrases.where(matches[i : i + chunk_size])
        for i in range(0, len(matches), chunk_size)
    )


def _find_covered_spans(depth: int, batches: Batches) -> Batches:
    """Find duplicate spans in shard-sorted rows, carrying the last shard into the next batch."""
    pending = []
    for batch in batches:
        yield _full_excerpt_spans(batch.filter(batch["excerpt"].is_null()))
        rows = pa.concat_batches([*pending, batch.filter(batch["excerpt"].is_valid())])
        shards = to_numpy(rows["shard"])
        n_complete = np.count_nonzero(shards != shards[-1:])
        yield _spans_in_corpus_order(rows[:n_complete], depth)
        last_shard = rows[n_complete:]
        is_duplicate = _is_duplicate_excerpt(
            last_shard["excerpt"], to_numpy(last_shard["doc_id"])
        )
        yield _full_excerpt_spans(last_shard.filter(is_duplicate))
        pending = [last_shard.filter(~is_duplicate)]
    for rows in pending:
        yield _spans_in_corpus_order(rows, depth)


def _spans_in_corpus_order(rows: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return the spans to remove, keeping the earliest document in each run of equal suffixes.

    A phrase has fewer than `depth` suffixes, so its duplicate suffixes form one contiguous span.
    """
    order = sort_suffixes(rows["excerpt"], to_numpy(rows["phrase_length"]), depth)
    doc_ids = to_numpy(rows["doc_id"])[order.occurrence]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(order.is_new))
    is_duplicate = doc_ids > min_doc_ids[np.cumsum(order.is_new) - 1]
    row_idx = order.occurrence[is_duplicate]
    suffix_offsets = order.skipped[is_duplicate]
    starts = np.full(len(rows), depth)
    ends = np.zeros(len(rows), np.int64)
    np.minimum.at(starts, row_idx, suffix_offsets)
    np.maximum.at(ends, row_idx, suffix_offsets + depth)
    return _build_span_batch(rows.filter(ends > 0), starts[ends > 0], ends[ends > 0])


def _full_excerpt_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    return _build_span_batch(
        rows, np.zeros(len(rows), np.int64), to_numpy(rows["n_bytes"])
    )


def _build_span_batch(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert excerpt-relative spans to document offsets for every occurrence of each excerpt."""
    excerpt_starts, offsets = flatten_lists(rows["starts"])
    row_idx = offsets_to_row_indices(offsets)
    return pa.record_batch(
        {
            "doc_id": to_numpy(rows["doc_id"])[row_idx],
            "start": (excerpt_starts + starts[row_idx]).astype(np.int32),
            "end": (excerpt_starts + ends[row_idx]).astype(np.int32),
        }
    )


def _remove_spans(
    whole_characters: bool, texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""
    content, offsets = flatten_bytes(texts)
    starts, span_offsets = flatten_lists(starts)
    text_idx = offsets_to_row_indices(span_offsets)
    starts, ends = (
        starts + offsets[text_idx],
        flatten_lists(ends)[0] + offsets[text_idx],
    )
    if whole_characters:
        starts = _to_character_boundary(content, starts, offsets[text_idx], step=-1)
        ends = _to_character_boundary(content, ends, offsets[text_idx + 1], step=1)
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    starts, ends, text_idx = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        text_idx[is_new_span],
    )

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    merged_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    deduplicated = to_binary_array(
        content[keep_mask], offsets - lengths_to_offsets(ends - starts)[merged_offsets]
    )
    relative_bounds = [
        pa.array(bound - offsets[text_idx], pa.int32()) for bound in (starts, ends)
    ]
    merged_spans = to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), merged_offsets
    )
    return pa.StructArray.from_arrays([deduplicated, merged_spans], ["kept", "spans"])


def _to_character_boundary(
    content: np.ndarray, positions: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Move positions off UTF-8 continuation bytes (at most three per character)."""
    for _ in range(3):
        is_continuation = content.take(positions, mode="clip") & 0xC0 == 0x80
        positions = positions + step * (is_continuation & (positions != limits))
    return positions
