"""Report exports: CSV for end users and Parquet for downstream systems."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.sources.folders import Folder, escape_glob
from forecourt.sources.scratch import scratch_folder

# RFC 4180 quoting with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}


def export_report(report: DataFrame, folder: Folder) -> None:
    """Write the report to ``<folder>/csv`` and ``<folder>/parquet``, replacing any earlier export.

    Both formats are fully staged in scratch storage first, so a report that fails leaves the old
    export intact. Files from ``report-00000`` up are then overwritten, with zero-row files
    replacing any surplus ones. Nothing in ``folder`` is deleted, and no other file is modified.
    """
    with scratch_folder(folder.spark) as staging:
        _write(report, "parquet", staging / "parquet")
        _write(read_parquet_export(staging, report.schema), "csv", staging / "csv")
        for fmt in _FORMAT_OPTIONS:
            part_files = (staging / fmt).files("part-*")
            existing_files = (folder / fmt).files(f"report-{'[0-9]' * 5}.{fmt}")
            if (surplus := len(existing_files) - len(part_files)) > 0:
                _write(report.limit(0), fmt, staging / f"empty-{fmt}")
                part_files += (staging / f"empty-{fmt}").files("part-*") * surplus
            for index, part_file in enumerate(part_files):
                (folder / fmt).copy_in(part_file, f"report-{index:05d}.{fmt}")


def read_csv_export(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read an export's CSV files."""
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Spark reads "" as null by default, so set nullValue to a sentinel that never occurs.
    reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST")
    return reader.csv(escape_glob(f"{folder.path}/csv"))


def read_parquet_export(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read an export's Parquet files."""
    return folder.spark.read.schema(schema).parquet(
        escape_glob(f"{folder.path}/parquet")
    )


def _write(df: DataFrame, fmt: str, folder: Folder) -> None:
    df.write.format(fmt).options(**_FORMAT_OPTIONS[fmt]).save(folder.path)
