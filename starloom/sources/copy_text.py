r"""Bulk-load text: UTF-8, tab-separated, CSV quoting, no header, \N for null.

Load each part file into PostgreSQL with
COPY table FROM STDIN WITH (FORMAT CSV, DELIMITER E'\t', NULL '\N').
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    isnan,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from starloom.operators.columns import column

NULL_MARKER = r"\N"
NEEDS_QUOTES = r'[\t"\n\r]'
# Quoted line breaks make a file unsplittable, so files are kept small enough for one task.
RECORDS_PER_FILE = 1_000_000


def format_copy_record(schema: StructType) -> Column:
    """Build an expression that serializes a row as a COPY record, without the trailing newline.

    Spark's CSV writer is not used: it trims whitespace, escapes with backslashes and quotes more
    than the loader expects.
    """
    return concat_ws("\t", *[_format_field(field) for field in schema])


def _format_field(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        text = when(value.rlike(NEEDS_QUOTES), quoted).otherwise(value)
    elif isinstance(field.dataType, DoubleType | FloatType):
        text = when(~isnan(value), value.cast("string"))
    else:
        text = value.cast("string")
    return coalesce(text, lit(NULL_MARKER))


def write_copy_text(df: DataFrame, path: str) -> int:
    """Write `df` to a new folder of bulk-load part files and return the row count."""
    observation = Observation()
    records_df = df.observe(observation, count("*").alias("n_rows")).select(
        format_copy_record(df.schema)
    )
    records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, lineSep="\n"
    )
    return observation.get["n_rows"]


def read_copy_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    r"""Read bulk-load text, failing the job on a field count or type mismatch.

    Empty strings remain distinct from nulls. A string that is exactly \N is read as null.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path,
        schema=string_schema,
        sep="\t",
        lineSep="\n",
        quote='"',
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        unescapedQuoteHandling="RAISE_ERROR",
        mode="FAILFAST",
    )
    return raw_df.select(*[_parse_field(field).alias(field.name) for field in schema])


def _parse_field(field: StructField) -> Column:
    # The CSV reader returns null for an empty field and does not recognize the null marker.
    text = column(field.name)
    if isinstance(field.dataType, StringType):
        fallback = lit("")
    else:
        type_name = field.dataType.simpleString()
        fallback = raise_error(
            f"malformed record: {field.name} is not of type {type_name}"
        )
    return when(
        ~text.eqNullSafe(NULL_MARKER), coalesce(text.try_cast(field.dataType), fallback)
    )
