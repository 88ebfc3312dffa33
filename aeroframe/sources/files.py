"""Text files: JSON-lines bookings, the headerless airport CSV and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.sources.lines import parse_lines


def read_bookings_json(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """JSON-lines booking envelopes with a fixed schema.

    Each line is read as text and parsed with the envelope schema. A line that
    is not a single JSON object is kept with NULL ``timestamp`` and ``event``
    and its text in ``_corrupt_record``, so it can be counted and set aside.
    Reading text first also lets a query use the corrupt-record column alone.
    """
    reader = spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.text(path)
    parsed = parse_lines(lines, line_col="value", keep=["value"])
    return parsed.select(
        F.when(~F.col("is_corrupt"), F.col("timestamp")).alias("timestamp"),
        F.when(~F.col("is_corrupt"), F.col("event")).alias("event"),
        F.when(F.col("is_corrupt"), F.col("value")).alias(schemas.CORRUPT_COLUMN),
    )


# CSV in which quotes are doubled, quoted line breaks belong to the value, and only an
# unquoted empty field is null: no text equals the null value, so quoted empty text stays.
EXACT_CSV = {"escape": '"', "multiLine": "true", "nullValue": "\0"}


def read_airports_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The headerless airport CSV as 14 named text columns."""
    reader = spark.read.schema(schemas.AIRPORTS).option("header", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report as CSV part files with a header row, replacing the folder (the job's stated output)."""
    keep_spaces(report.write).mode("overwrite").options(header="true", escape='"').csv(path)


def keep_spaces(writer: DataFrameWriter) -> DataFrameWriter:
    """CSV output that keeps spaces around values, which the writer otherwise cuts off."""
    return writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table; by default the target must not exist yet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
