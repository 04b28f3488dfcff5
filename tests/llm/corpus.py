"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.sources.tables import create_small_df

# Synthetic edge cases for tokenization, casing and normalisation; some are deliberately malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "12345 67 !!! ...",
    "It's THEY'RE  we'll\tI'd 'S '' 'tis",
    "Cafe\u0301 café İstanbul ΟΔΟΣ ß ǅ ﬁ \u0301alone",
    "no\u00a0break\u2003wide\u0085next\u200bzero\x1cfile\ufeff",
    "数据处理は楽しい 😀👍🏽 مرحبا",
    "<|endoftext|>inside<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00 one\x01 \x01 \x01\x01",
    "a" * 1500,
    "ab" * 400 + " " + "!" * 300,
]
# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "id ids score features kept spans start length shard bucket hub cell vector document content "
    "cut count n label probability prediction position chosen language"
).split()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra conflicting columns."""
    return _with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    """Create a multi-partition (vec_id, embedding) DataFrame with extra conflicting columns."""
    return _with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way"))
    )


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> list:
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int, **options) -> str:
    return " ".join(generate_words(rng, n_words, **options))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
