"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. `run` materializes each stage's output to shared
storage, so executor loss never triggers recomputation of an earlier stage, and then cleans up the
stage's intermediate tables.

Every stage returns empty output for empty input. The two classifiers score each row
independently. From the third stage on, rows with a null id are dropped, and rows are deduplicated
by id, keeping the maximum text value.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from starloom.llm.execution import materialize_result
from starloom.llm.language import MULTILINGUAL_VOCABULARY, fit_language_model
from starloom.llm.near_duplicates import find_near_duplicate_groups
from starloom.llm.packing import pack_documents
from starloom.llm.quality import fit_quality_model
from starloom.llm.repeats import remove_repeats
from starloom.llm.rows import deduplicate_by_id, filter_by_ids, exclude_ids
from starloom.llm.tokens import resolve_tokenizer_path
from starloom.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the languages in the `lang` column.

    Drops documents whose text is null, contains no letters or matches none of those languages.
    If no document has a language label, keeps every document that contains a letter.
    """
    model = fit_language_model(docs, resolve_tokenizer_path(MULTILINGUAL_VOCABULARY))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.identify(spark, "text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positive examples in `labels`.

    Drops documents with null or blank text. If there are no positive examples, keeps all others.
    """
    positive_ids = (
        read_table(spark, sf_dir, "labels").where(col("quality") == 1).select("doc_id")
    )
    model = fit_quality_model(filter_by_ids(docs, positive_ids), docs)
    return docs.where(model.score(spark, "text") >= MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of 5-word shingles)."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    groups = find_near_duplicate_groups(docs, threshold=0.8, shingle_words=5)
    return exclude_ids(docs, groups.where(~col("kept")).select("doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes found in an earlier document, and update `n_chars`.

    Documents that become empty are dropped. Those with no duplicate spans are unchanged.
    """
    deduplicated = remove_repeats(docs, min_bytes=50, whole_characters=True)
    text = col("kept").cast("string")
    updated_doc = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    is_unchanged = size("spans") == 0
    return (
        deduplicated.where(is_unchanged | (octet_length("kept") > 0))
        .select(
            when(is_unchanged, col("document")).otherwise(updated_doc).alias("document")
        )
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 4096-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path(), capacity=4096, end_id=2
    ).pieces()


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
