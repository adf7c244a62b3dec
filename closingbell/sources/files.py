"""Read and write JSON Lines exports and CSV dumps for external systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, raise_error, struct, to_csv

from closingbell.runtime import checkpoint
from closingbell.sources.tables import Table

# RFC 4180, as used in database dumps: quotes are doubled, null is an empty field, and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep them small.
_RECORDS_PER_CSV_FILE = 500_000


def export_json(df: DataFrame, table: Table, export_dir: str) -> None:
    """Write a table as JSON Lines, including null fields, to a subdirectory named after the table.

    Overwrites only the previous export of that table. The export fails if any row is missing a required
    field.
    """
    null_checks = {
        name: coalesce(name, raise_error(f"A record of {table.name} lacks its {name}"))
        for name in table.required
    }
    records = table.as_served.conform(df).withColumns(null_checks)
    records.write.json(
        f"{export_dir}/{table.name}", mode="overwrite", ignoreNullFields=False
    )


def read_json(spark: SparkSession, table: Table, export_dir: str) -> DataFrame:
    """Read a table written by `export_json`."""
    return spark.read.json(
        f"{export_dir}/{table.name}", schema=table.as_served.ddl, mode="FAILFAST"
    )


def dump_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write a table to a new directory of CSV files that `read_csv` can restore losslessly."""
    writer = table.conform(df).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_CSV_FILE
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_csv(
    spark: SparkSession, table: Table, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV dump with the declared schema, and return the valid rows and the text of malformed records."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="record",
    )
    records = checkpoint(
        reader.csv(path, schema=f"{table.ddl}, record string", enforceSchema=False)
    )
    is_valid = isnull("record") & table.is_complete()
    record_text = coalesce("record", to_csv(struct(*table.columns), {"escape": '"'}))
    malformed = records.filter(~is_valid).select(
        lit(table.name).alias("table_name"), record_text.alias("record")
    )
    return records.filter(is_valid).drop("record"), malformed
