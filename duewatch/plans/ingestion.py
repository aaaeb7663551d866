"""Ingest branch office files from the landing folders and run the daily job directly on them.

A rejected file yields no rows and is listed with its rejection reason. There is no fallback to
an older file, because stale data would be mistaken for today's.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.operators.columns import SchemaError, append_by_name
from duewatch.plans.report import ReportInputs, run_daily_job
from duewatch.sources import workbooks
from duewatch.sources.drops import latest_delivery_path, read_delivery
from duewatch.sources.files import escape_glob, materialize, new_scratch_path
from duewatch.sources.outputs import publish
from duewatch.sources.tables import Tables
from duewatch.sources.workbooks import SheetLayout

_LOGGER = logging.getLogger(__name__)

MEMBER_LIST = schemas.schema(member_id=schemas.LONG, profile_group=schemas.STRING)
MEMBER_LIST_FEEDS = ("revesta", "acr", "profile")

# Maps each table to the feed that defines its workbook layout.
_FEED_BY_TABLE = {
    "portfolio": "portfolio",
    "ledger": "portfolio",
    "contacts": "contacts",
    "list_revesta": "revesta",
    "list_acr": "acr",
    "profiles": "profile",
}

# Headers of the lookup tables that the head office maintains manually, one workbook per table.
LOOKUP_HEADERS = {
    "cut_calendar": {"cut_day": "Dia_Corte", "fall_day": "Caida"},
    "segment_risk": {"segment": "Segmentacion", "risk": "Riesgo"},
    "response_map": {
        "response": "RESPUESTA",
        "response_rank": "Prioridad",
        "contacted": "Contacto",
        "direct_contact": "Contacto Directo",
        "effective": "Efectivo",
    },
}


def feed_layouts(settings: Settings) -> dict[str, SheetLayout]:
    """Return the expected sheet and headers of each feed's workbooks."""

    def build_layout(columns: list[str]) -> SheetLayout:
        return SheetLayout(schemas.sheet_headers(columns, settings.organisation))

    return {
        "portfolio": build_layout(schemas.PORTFOLIO_SHEET.names),
        "contacts": build_layout(schemas.CONTACT_SHEET.names),
        "revesta": SheetLayout({"member_id": "Cedula"}),
        "acr": SheetLayout({"member_id": "ASO_IDENTIFICACION"}),
        "profile": SheetLayout(
            {"member_id": "strIdentificacion", "profile_group": "strAgrupacionPerfil"}
        ),
        "relief": SheetLayout(sheet="DATA SIMULADOR"),
    }


def table_layout(table: str, settings: Settings) -> SheetLayout:
    """Return an input table's sheet layout, with no headers if it has no workbook source."""
    if table in LOOKUP_HEADERS:
        return SheetLayout(
            LOOKUP_HEADERS[table], keeps_others=table in schemas.OPEN_SCHEMA_TABLES
        )
    return feed_layouts(settings).get(_FEED_BY_TABLE.get(table), SheetLayout())


def select_workbooks(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Select all contact exports and, for the other feeds, the latest workbook per folder."""
    snapshot_feeds = [feed for feed in feeds if feed != "contacts"]
    latest_files = workbooks.select_latest_workbooks(
        files.filter(sql_in("feed", snapshot_feeds))
    )
    return (
        latest_files.union(files.filter("feed = 'contacts'"))
        if "contacts" in feeds
        else latest_files
    )


def list_rejected(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the files that failed validation and the folders that contain no workbook."""
    empty_folders = (
        files.groupBy("folder", "feed")
        .agg(*aliased_columns(has_workbook=f"bool_or({workbooks.IS_WORKBOOK})"))
        .filter("NOT has_workbook")
        .selectExpr("folder AS path", "feed", "'no_workbook' AS verdict")
    )
    invalid_files = workbooks.get_file_statuses(decoded).filter("verdict <> 'ok'")
    return invalid_files.unionByName(empty_folders, allowMissingColumns=True)


def load_feeds(
    files: DataFrame,
    feeds: Sequence[str],
    output_path: str,
    settings: Settings,
    old_too: bool = False,
) -> DataFrame:
    """Decode the feeds' workbooks once and publish rejections to ``<output_path>/rejected``."""
    files = files.filter(sql_in("feed", feeds))
    selected_files = files if old_too else select_workbooks(files, feeds)
    decoded = materialize(
        workbooks.decode_workbooks(selected_files, feed_layouts(settings)), ["feed"]
    )
    if rejected_count := publish(
        list_rejected(files, decoded), f"{output_path}/rejected"
    ).count():
        _LOGGER.warning(
            "the result lacks %d rejected deliveries, see %s/rejected",
            rejected_count,
            output_path,
        )
    return decoded


def read_landing_inputs(
    files: DataFrame, output_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    """Read the five report inputs that offices deliver as workbooks, keyed by table name."""
    feeds = ("portfolio", "contacts", *MEMBER_LIST_FEEDS)
    if (
        unknown_feed := files.filter(f"NOT {sql_in('feed', feed_layouts(settings))}")
        .select("folder")
        .first()
    ):
        _LOGGER.warning(
            "folders that are named after no feed are ignored, such as %s",
            unknown_feed.folder,
        )
    decoded = load_feeds(files, feeds, output_dir, settings)
    sheets = {feed: decoded.filter(sql_in("feed", [feed])) for feed in feeds}
    # Both the ledger and the report read the snapshot, so materialize it to cast its cells once.
    snapshot = materialize(
        workbooks.extract_typed_rows(sheets["portfolio"], schemas.PORTFOLIO_SHEET)
    )
    return {
        "portfolio": snapshot,
        "contacts": workbooks.extract_text_rows(
            sheets["contacts"], schemas.CONTACT_SHEET.names
        ),
        "list_revesta": workbooks.extract_typed_rows(sheets["revesta"], MEMBER_LIST),
        "list_acr": workbooks.extract_typed_rows(sheets["acr"], MEMBER_LIST),
        "profiles": workbooks.extract_text_rows(sheets["profile"], MEMBER_LIST.names),
    }


def read_latest_snapshots(
    spark: SparkSession,
    folder_glob: str,
    settings: Settings,
    output_dir: str | None = None,
) -> DataFrame:
    """Read typed rows from the latest portfolio workbook in each folder matching a glob.

    Rejected deliveries are published to ``<output_dir>/rejected``. Raises ``FileNotFoundError``
    if no workbook is valid.
    """
    files = workbooks.scan_drop_folders(spark, folder_glob, "portfolio")
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    decoded = load_feeds(files, ["portfolio"], output_dir, settings)
    if decoded.filter("verdict = 'ok'").isEmpty():
        raise FileNotFoundError(
            f"no readable workbook at {folder_glob}, see {output_dir}/rejected"
        )
    return workbooks.extract_typed_rows(decoded, schemas.PORTFOLIO_SHEET)


def read_workbook_table(
    spark: SparkSession, location: str, table: str, settings: Settings
) -> DataFrame:
    """Read one daily job input from a specific workbook or from a folder with any name.

    For a folder, reads the latest workbook, or all workbooks for ``contacts``. The caller
    specified the location explicitly, so a missing or invalid file is an error. Extra cut calendar
    columns are kept as strings. For the ledger, ``first_seen`` is the workbook's modification date.
    """
    layout = table_layout(table, settings)
    if not layout.headers:
        raise SchemaError(f"{table} is not kept in workbooks")
    files = workbooks.scan_drop_folders(spark, escape_glob(location), table)
    selected_files = select_workbooks(files, [table])
    decoded = materialize(workbooks.decode_workbooks(selected_files, {table: layout}))
    if rejection := list_rejected(files, decoded).first():
        reason = " ".join(filter(None, (rejection.verdict, rejection.missing_headers)))
        raise SchemaError(
            f"{location} cannot be read as {table}: {reason} in {rejection.path}"
        )

    table_schema = schemas.schema(
        *(schemas.TABLES[table][name] for name in layout.headers)
    )
    if layout.keeps_others:
        for header in (
            decoded.filter("sheet_row = 1").first().headers[len(table_schema) :]
        ):
            if header.lower() in map(
                str.lower, [*schemas.REPORT.names, *table_schema.names]
            ):
                raise SchemaError(
                    f"the report already has the column {header} of {location}"
                )
            table_schema.add(header, schemas.STRING)
    extra_exprs = ["date(modified_at) AS first_seen"] if table == "ledger" else []
    return workbooks.extract_typed_rows(decoded, table_schema, *extra_exprs)


def read_latest_delivery(
    spark: SparkSession, folder: str, extension: str, table: str, settings: Settings
) -> tuple[str, DataFrame]:
    """Return the name and rows of the latest ``.csv`` or ``.parquet`` delivery in a folder."""
    path = latest_delivery_path(spark, folder, extension)
    _LOGGER.info("%s comes from %s", table, path)
    return path.rpartition("/")[2], read_delivery(
        spark, path, table, table_layout(table, settings).headers
    )


def read_location(
    spark: SparkSession, location: str, table: str, settings: Settings
) -> DataFrame:
    """Read one daily job input, inferring its format from the location.

    ``<folder>/*.csv`` and ``<folder>/*.parquet`` resolve to a drop folder's latest delivery. Any
    other location is a CSV file, a workbook, a folder of workbooks or, by default, a Parquet table.
    """
    folder, _, name = location.rstrip("/").rpartition("/")
    if name.lower() == "*.xlsx":
        return read_workbook_table(spark, folder, table, settings)
    if name.startswith("*."):
        return read_latest_delivery(spark, folder, name[1:], table, settings)[1]
    if name.lower().endswith(".csv"):
        return read_delivery(
            spark, location.rstrip("/"), table, table_layout(table, settings).headers
        )
    if (
        workbooks.scan_drop_folders(spark, escape_glob(location))
        .filter(workbooks.IS_WORKBOOK)
        .isEmpty()
    ):
        return Tables(spark, folder, {table: location}).read(table)
    return read_workbook_table(spark, location, table, settings)


def load_lookups(
    spark: SparkSession,
    locations: Mapping[str, str],
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Publish manually maintained lookups as typed tables at ``<output_dir>/<name>``.

    Replaces earlier loads. Nothing is written unless every lookup can be read. Returns the rows
    of all lookups, with the table name in the ``lookup`` column.
    """
    lookups = {
        name: read_workbook_table(spark, path, name, settings)
        for name, path in locations.items()
    }
    published = (
        publish(df, f"{output_dir}/{name}").selectExpr(
            f"{literal(name)} AS lookup", "*"
        )
        for name, df in lookups.items()
    )
    return reduce(append_by_name, published)


def newest_workbook_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest workbook in each drop folder without opening any file."""
    return workbooks.find_latest_per_folder(Tables(spark, tables_dir).read("workbooks"))


def workbook_validation(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check every delivered workbook for corruption and for the expected sheet and headers."""
    files = Tables(spark, tables_dir).read("workbooks")
    decoded = workbooks.decode_workbooks(files, feed_layouts(settings), with_rows=False)
    return workbooks.get_file_statuses(decoded)


def ingest_portfolio_workbooks(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each office's latest portfolio workbook into one typed table."""
    output_path = (
        f"{output_dir or new_scratch_path(spark, 'ingest')}/portfolio_workbooks"
    )
    files = Tables(spark, tables_dir).read("workbooks")
    decoded = load_feeds(files, ["portfolio"], output_path, settings)
    rows = workbooks.extract_typed_rows(
        decoded, schemas.PORTFOLIO_SHEET, "path", "sheet_row"
    )
    return publish(rows, f"{output_path}/rows")


def ingest_contact_workbooks(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all contact exports into one table as strings, to preserve leading zeros in IDs."""
    output_path = f"{output_dir or new_scratch_path(spark, 'ingest')}/contact_workbooks"
    files = Tables(spark, tables_dir).read("workbooks")
    decoded = load_feeds(files, ["contacts"], output_path, settings)
    rows = workbooks.extract_text_rows(
        decoded, schemas.CONTACT_SHEET.names, "path", "sheet_row"
    )
    return publish(rows, f"{output_path}/rows")


def ingest_member_lists(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the latest eligibility lists and profiles into one table with a common ID column."""
    output_path = f"{output_dir or new_scratch_path(spark, 'ingest')}/member_lists"
    files = Tables(spark, tables_dir).read("workbooks")
    decoded = load_feeds(files, MEMBER_LIST_FEEDS, output_path, settings)
    rows = workbooks.extract_typed_rows(
        decoded, MEMBER_LIST, "path", "sheet_row", "feed"
    )
    return publish(rows, f"{output_path}/rows")


def ingest_named_sheet(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each office's latest relief-offer sheet as one row per cell, as its layout varies."""
    output_path = f"{output_dir or new_scratch_path(spark, 'ingest')}/relief_sheets"
    files = Tables(spark, tables_dir).read("workbooks")
    cells = workbooks.explode_cells(
        load_feeds(files, ["relief"], output_path, settings)
    )
    return publish(cells, f"{output_path}/rows")


def daily_report_from_workbooks(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job on the offices' raw file drops and return the published report."""
    tables = Tables(spark, tables_dir)
    output_dir = output_dir or new_scratch_path(spark, "daily")
    landing_inputs = read_landing_inputs(tables.read("workbooks"), output_dir, settings)
    inputs = ReportInputs.from_tables(tables, **landing_inputs).current()
    return run_daily_job(inputs, output_dir, settings)
