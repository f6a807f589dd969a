"""Read rent and district-to-postcode CSV files into the tables the jobs take.

Rent files keep their whole text as the sheet body, so the sheet parser, its
quarantine and the name rules apply unchanged.  Bridge files are read with an
explicit schema after numbering their lines, so range rules can address them.
Typed tables of any size are read by ``read_csv_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.sources.rent_csv import sheet_lines

# Header of a bridge file and the schema its lines are read with.
BRIDGE_LINE_SCHEMA = "district STRING, postal_code STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def rent_sheets_from_files(
    spark: SparkSession, path: str, city: str, country: str, published_at=None
) -> DataFrame:
    """One rent sheet row per file under ``path`` (``sheet_id`` from the file name hash).

    Files are read whole, so quoting, CRLF endings and a byte-order mark reach
    the sheet parser as written.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.input_file_name().alias("file")
    )
    published = F.lit(published_at).cast("timestamp") if published_at is not None else F.current_timestamp()
    return files.select(
        F.xxhash64("file").alias("sheet_id"),
        F.lit(city).alias("city"),
        F.lit(country).alias("country"),
        published.alias("published_at"),
        "body",
    )


def district_codes_from_files(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Bridge rows of every file under ``path`` with 0-based line numbers per file.

    The header line is skipped; each data line is parsed with the bridge schema.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.input_file_name().alias("file")
    )
    lines = sheet_lines(files.select(F.xxhash64("file").alias("sheet_id"), F.lit(city).alias("city"), "body"))
    parsed = lines.where(F.length("raw_line") > 0).select(
        "sheet_id", "city", (F.col("line_no") - 1).alias("line_no"),
        F.from_csv("raw_line", BRIDGE_LINE_SCHEMA, _CSV_OPTIONS).alias("f"),
    )
    return parsed.select(
        F.xxhash64("sheet_id", "line_no").alias("entry_id"),
        "city",
        F.col("line_no").cast("int"),
        F.col("f.district").alias("district"),
        F.trim(F.col("f.postal_code")).alias("postal_code"),
    )


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headed CSV files under ``path`` as a typed table; texts come back exactly as written.

    Fields follow ``schema`` in order, and each row is one line, so Spark splits a large
    file over many tasks. An empty text is not null.
    """
    table = spark.read.csv(path, schema=schema, header=True, quote='"', escape='"')
    texts = [f.name for f in table.schema if f.dataType.typeName() == "string"]
    return table.fillna("", subset=texts)
