"""Line-by-line ingestion of labelled CSV files that may contain malformed records.

Spark's CSV reader silently repairs stray and unclosed quotes, and may consume subsequent lines in the process.
Here each line is parsed independently and is either accepted or quarantined with a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.labels import binary_label
from textpulse.runtime import cached
from textpulse.sources.text_files import latin1_line

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long text.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_ID_PATTERN = r"\A[0-9]{1,18}\z"


def _leading_fields_pattern(n_fields: int) -> str:
    return r"\A" + ",".join([_FIELD_PATTERN] * n_fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate rows with ``line_no`` and ``raw``, adding ``status``, ``item_id``, ``label`` and ``text``.

    The status is the first match among 'header', 'malformed', 'bad_id', 'bad_label' and 'ok'. The parsed fields
    are null unless it is 'ok'.
    """
    field_names = ("item_id", "label", "text")
    parsed = (
        lines.withColumn("line", latin1_line(F.col("raw")))
        .withColumns(
            {
                name: F.regexp_extract("line", _leading_fields_pattern(i), i)
                for i, name in enumerate(field_names, 1)
            }
        )
        .withColumns({name: _unquote(F.col(name)) for name in field_names})
        .withColumn("label", binary_label(F.col("label")))
    )
    status = (
        F.when(F.col("line_no") == 1, "header")
        .when(
            ~F.col("line").rlike(_leading_fields_pattern(len(field_names)) + r"\z"),
            "malformed",
        )
        .when(~F.col("item_id").rlike(_ID_PATTERN), "bad_id")
        .when(F.col("label").isNull(), "bad_label")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        F.when(is_valid, F.col("item_id").try_cast("long")).alias("item_id"),
        F.when(is_valid, F.col("label")).alias("label"),
        F.when(is_valid, F.col("text")).alias("text"),
    )


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse ``lines`` and overwrite the ``accepted`` and ``quarantine`` tables.

    Each line is written to exactly one table; headers are quarantined. Returns the union of both tables, read back
    as ``(line_id, status, item_id, label, text)``.
    """
    written_tables = []
    with cached(parse_lines(lines)) as parsed:
        accepted = parsed.filter("status = 'ok'").select(
            "line_id", "status", "item_id", "label", "text"
        )
        rejected = parsed.filter("status != 'ok'").select(
            "line_id", "file_name", "line_no", "raw", "status"
        )
        for name, df in (("accepted", accepted), ("quarantine", rejected)):
            df.write.mode("overwrite").parquet(f"{output_dir}/{name}")
            written_tables.append(
                lines.sparkSession.read.schema(df.schema).parquet(
                    f"{output_dir}/{name}"
                )
            )
    return (
        written_tables[0]
        .unionByName(written_tables[1], allowMissingColumns=True)
        .select(accepted.columns)
    )
