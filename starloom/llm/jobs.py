"""Jobs that run each operator on a directory of tables and return a compact, auditable result.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a
subset of documents, and `embeddings` (vec_id, embedding). Classifier jobs exclude a deterministic
holdout set from training and flag its rows, so that accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from starloom.llm.bpe import AutomatonTokenizer
from starloom.llm.language import MULTILINGUAL_VOCABULARY, fit_language_model
from starloom.llm.near_duplicates import find_near_duplicate_groups
from starloom.llm.neighbours import find_nearest_neighbours
from starloom.llm.packing import pack_documents
from starloom.llm.quality import fit_quality_model
from starloom.llm.range_join import find_similar_vector_groups
from starloom.llm.repeats import remove_repeats
from starloom.llm.rows import filter_by_ids
from starloom.llm.token_store import read_token_store, write_token_store
from starloom.llm.tokens import n_ids, resolve_tokenizer_path
from starloom.llm.toxicity import fit_toxicity_model
from starloom.runtime.scratch import scratch_path
from starloom.sources.tables import read_table


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise each result."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    )
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("long")
    return deduplicated.select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on positive labels only and holding out a third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    positive_labels = read_table(spark, data_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    train_docs = docs.select("doc_id", "text").where(~held_out)
    model = fit_quality_model(
        filter_by_ids(train_docs, positive_labels.select("doc_id")), train_docs
    )
    scored = docs.select("doc_id", model.score(spark, "text").alias("score"))
    return _with_prediction(scored, held_out)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(folder=tokenizer_dir), 4096, end_id=2
    ).pieces()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(model.score(docs), held_out)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity of at least 0.95."""
    return find_similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back offsets, token counts and checksums."""
    store_dir = output_dir or scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, store_dir, resolve_tokenizer_path(folder=tokenizer_dir), end_id=1
    )
    return read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        n_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = AutomatonTokenizer(spark, resolve_tokenizer_path(folder=tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    vocabulary_path = resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    prediction = fit_language_model(docs.where(~held_out), vocabulary_path).identify(
        spark, "text"
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


JOBS = (
    document_languages,
    quality_scores,
    toxicity_scores,
    near_duplicate_documents,
    repeated_passages,
    near_duplicate_embeddings,
    embedding_neighbours,
    bpe_round_trip,
    packed_pieces,
    stored_token_ids,
)
