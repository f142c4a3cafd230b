"""CSV corpora: the headerless labelled corpus and exports with a header.

Both readers use a fixed schema of strings, so nothing is inferred and a
column never changes type between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.sources.csv_records import parse_records, read_records

LABELLED_COLUMNS = ["_c0", "_c1", "_c2", "_c3", "_c4", "_c5"]
LABELLED_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LABELLED_COLUMNS])

# Quoting that round-trips any text: fields are quoted with '"' and a quote
# inside a field is doubled; white space at the ends of a field is kept.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Reading: an unquoted empty field is null and a quoted "" an empty string.
# The null marker is set to a character that never occurs in text, so only a
# missing value reads as null.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headerless six-column CSV by position, every value a string.

    One record per line, so large files split across tasks.  An unquoted
    empty field reads as null and a quoted empty one as an empty string.
    """
    return (spark.read.schema(LABELLED_CSV_SCHEMA).options(**READ_OPTIONS)
                 .option("header", "false").option("multiLine", "false").csv(path))


def read_posts_csv(spark: SparkSession, path: str, columns: list[str],
                   multi_line: bool = True) -> DataFrame:
    """Scan a CSV export with a header whose quoted fields may hold line breaks.

    Column names come from the header and every value is a string (nothing is
    inferred); only ``columns`` are parsed.  Large files are read by many tasks.
    Without ``multi_line`` every line break ends a record.
    """
    reader = spark.read.options(**READ_OPTIONS).option("header", "true").option("inferSchema", "false")
    df = reader.option("multiLine", str(multi_line).lower()).csv(path)
    if multi_line:
        df = parse_records(read_records(spark, path), df.columns, {**READ_OPTIONS, "multiLine": "true"})
    return df.select([F.col(c).cast("string").alias(c) for c in columns])


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write every column as text with the round-trip quoting above.

    ``path`` must not exist yet: nothing already there is replaced."""
    as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (as_text.write.mode("errorifexists").options(**CSV_OPTIONS)
            .option("header", str(header).lower()).csv(path))
