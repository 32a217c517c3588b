"""The dialect used for all CSV output: RFC 4180 quoting, with text preserved exactly.

CSV cannot distinguish an empty value from a missing one, so both are read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # This would default to the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame, header: bool) -> DataFrameWriter:
    """Return a CSV writer that overwrites any existing output."""
    writer = (
        df.write.format("csv")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    return writer.options(**_CSV_OPTIONS, header=header, lineSep="\n")


def csv_reader(
    spark: SparkSession, schema: str, header: bool, multi_line: bool = True
) -> DataFrameReader:
    """Return a CSV reader that fails if a file's header does not match ``schema``.

    Multiline CSV files are not splittable (one task reads each), so large outputs are stored as many files.
    """
    reader = spark.read.format("csv").schema(schema)
    return reader.options(
        **_CSV_OPTIONS, header=header, enforceSchema=False, multiLine=multi_line
    )


def write_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Write a small report to ``<output_dir>/reports/<name>`` as a single CSV file with a header."""
    csv_writer(report.repartition(1), header=True).save(f"{output_dir}/reports/{name}")


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    return spark.read.options(**_CSV_OPTIONS, header=True, inferSchema=True).csv(
        f"{output_dir}/reports/{name}"
    )
