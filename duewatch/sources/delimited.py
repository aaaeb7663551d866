"""Spreadsheet-compatible CSV exports that have a header row and round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.files import create_marker, list_matching
from duewatch.sources.outputs import EDITION, OutputTable

_MANIFEST = "_manifest.txt"

# RFC 4180 quoting with no trimming. By default, Spark escapes with backslashes and strips leading
# and trailing whitespace. The row limit keeps each file small enough for one worksheet.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def export_csv(df: DataFrame, folder: str, headers: Mapping[str, str]) -> DataFrame:
    """Publish a DataFrame as CSV with the given headers, and return the rows read back.

    Empty strings are read back as null, like blank cells. All other values are unchanged. Older
    versions stay in the folder, so a manifest lists this version's files for downstream consumers.
    """
    renamed_df = df.toDF(*(headers[name] for name in df.columns))
    table = OutputTable(
        df.sparkSession, folder, renamed_df.schema, (), "csv", CSV_OPTIONS
    )
    exported_df = table.publish(renamed_df)
    version_path = list(table.editions().values())[-1]
    csv_paths = list_matching(df.sparkSession, version_path, "*.csv")
    create_marker(
        df.sparkSession,
        f"{version_path}/{_MANIFEST}",
        "".join(f"{p}\n" for p in csv_paths),
    )
    return exported_df.toDF(*df.columns)


def latest_manifest_path(spark: SparkSession, folder: str) -> str:
    """Return the manifest path of the latest export in a folder."""
    manifests = list_matching(spark, folder, f"{EDITION}=*/{_MANIFEST}")
    if not manifests:
        raise FileNotFoundError(f"nothing is exported at {folder}")
    return manifests[-1]
