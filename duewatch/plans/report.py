"""The daily job: extend the ledger, build the follow-up report and publish it by date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, DateMode, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal, sql_in
from duewatch.functions.parsing import id_value
from duewatch.functions.scalars import fill_blank, fill_null
from duewatch.operators.columns import project
from duewatch.operators.deliveries import get_latest_snapshot, report_date_columns
from duewatch.operators.joins import (
    broadcast_if_small,
    repartition_by_key,
    find_hot_keys,
)
from duewatch.plans.accounts import (
    add_follow_up,
    add_offers,
    add_profile,
    add_roll_state,
    add_tenure,
    add_work_priority,
)
from duewatch.plans.contacts import materialize_summary, summarise_contacts
from duewatch.plans.ledger import (
    LedgerTable,
    extend_ledger,
    validate_snapshot_date,
    select_cohort,
)
from duewatch.plans.population import build_population
from duewatch.session import run_concurrently
from duewatch.sources.delimited import export_csv, latest_manifest_path
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import OutputSet, list_superseded_versions
from duewatch.sources.tables import Tables

# Lookup tables that, like the portfolio, are delivered as dated snapshots.
DELIVERED_LOOKUPS = ("segment_risk", "list_revesta", "list_acr", "profiles")

# Hot-key threshold. Joins fan out a member's account, debtor and profile rows; this many input
# rows in total produce fewer than 300,000 report rows.
_ORDINARY_ROWS = 200


@dataclass(frozen=True)
class ReportInputs:
    """The ten report inputs, whether read from tables, workbooks or a database.

    If ``contact_summary`` is provided, such as the one maintained by the streaming job, the report
    does not read the contact log. ``ledger`` is ``None`` for a site with no existing ledger.
    """

    portfolio: DataFrame
    ledger: DataFrame | None
    cut_calendar: DataFrame
    segment_risk: DataFrame
    contacts: DataFrame
    response_map: DataFrame
    list_revesta: DataFrame
    list_acr: DataFrame
    enrolment: DataFrame
    profiles: DataFrame
    contact_summary: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables: Tables, **overrides: DataFrame | None) -> ReportInputs:
        """Read the inputs not in ``overrides``. An invalid schema fails here, before any write."""
        overrides = overrides if tables.has("ledger") else {"ledger": None, **overrides}
        names = [
            f.name
            for f in fields(cls)
            if f.name in schemas.TABLES and f.name not in overrides
        ]
        return cls(**tables.read_many(names), **overrides)

    def current(self) -> ReportInputs:
        """Return the inputs with each dated input filtered to its latest snapshot."""
        snapshot_inputs = {
            name: getattr(self, name) for name in ("portfolio", *DELIVERED_LOOKUPS)
        }
        dated_inputs = {
            name: df
            for name, df in snapshot_inputs.items()
            if "snapshot_date" in df.columns
        }
        return replace(
            self, **{name: get_latest_snapshot(df) for name, df in dated_inputs.items()}
        )

    def as_of(self, day: date) -> ReportInputs:
        """Return the inputs as of ``day``, excluding snapshots and contacts logged after it."""
        names = "portfolio", *DELIVERED_LOOKUPS
        snapshot_inputs = {
            name: getattr(self, name).filter(f"snapshot_date <= {literal(day)}")
            for name in names
        }
        contacts = self.contacts.filter(f"date(logged_at) <= {literal(day)}")
        return replace(
            self, contacts=contacts, contact_summary=None, **snapshot_inputs
        ).current()

    def summarised(self, settings: Settings) -> ReportInputs:
        """Return the inputs with a ``contact_summary``, materialized from the log if missing."""
        if self.contact_summary is not None:
            return self
        return replace(
            self,
            contact_summary=materialize_summary(
                self.contacts, self.response_map, settings
            ),
        )


# Report rows must be distinct before the profile join. Every joined value appears in the
# report, so the stages deduplicate their narrow inputs instead of the wide result.
Stage = Callable[[DataFrame, ReportInputs, Settings], DataFrame]


def with_movement(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the billing cut, the roll state and the capped age."""
    return add_roll_state(accounts, inputs.cut_calendar.distinct(), settings)


def with_priority(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the amount band, the risk and the work priority."""
    risks = inputs.segment_risk.withColumn("risk", fill_null("risk", rules.LOW_RISK))
    return add_work_priority(accounts, risks.distinct(), settings)


def with_follow_up(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the best contact and the follow-up flags. Must run after ``with_movement``."""
    summary = get_report_contacts(inputs.summarised(settings), settings)
    return add_follow_up(accounts, summary.distinct(), settings)


def with_offers(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the relief offers and the small-balance flag."""
    return add_offers(accounts, inputs.list_revesta, inputs.list_acr, settings)


def with_tenure(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the membership tenure in months and the tenure band."""
    return add_tenure(accounts, inputs.enrolment, settings)


def with_profile(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Add the profile group. Duplicate profile rows produce duplicate report rows."""
    return add_profile(accounts, inputs.profiles, settings)


STAGES = (
    with_movement,
    with_priority,
    with_offers,
    with_tenure,
    with_follow_up,
    with_profile,
)


def select_report_accounts(inputs: ReportInputs, settings: Settings) -> DataFrame:
    """Filter the working population to the campaigns sent to the contact centre."""
    population = build_population(inputs.portfolio, inputs.ledger, settings)
    return population.filter(sql_in("campaign", settings.report_campaigns))


def get_report_contacts(inputs: ReportInputs, settings: Settings) -> DataFrame:
    """Return each debtor's contact summary formatted for the report, without raw ``debtor_id``."""
    summary = inputs.contact_summary
    if summary is None:
        summary = summarise_contacts(inputs.contacts, inputs.response_map, settings)
    filled_response = fill_blank("response", rules.NOT_WORKED)
    return summary.withColumn("response", filled_response).drop("debtor_id")


def build_report(inputs: ReportInputs, settings: Settings) -> DataFrame:
    """Build the report from the current snapshots and an already extended ledger.

    Account rows are wide, so they are repartitioned by member once and the joins reuse that
    partitioning. Only hot-key rows are shuffled for each join, which spreads the skew across tasks.
    """
    inputs = inputs.summarised(settings)
    hot_member_ids = _find_hot_members(inputs, settings)
    regular_inputs = (
        _filter_by_members(inputs, hot_member_ids, listed=False)
        if hot_member_ids
        else inputs
    )
    regular_inputs = replace(
        regular_inputs,
        cut_calendar=broadcast_if_small(regular_inputs.cut_calendar),
        segment_risk=broadcast_if_small(regular_inputs.segment_risk),
        contact_summary=repartition_by_key(regular_inputs.contact_summary, "member_id"),
    )
    report = _build_report_for_accounts(
        repartition_by_key(
            select_report_accounts(regular_inputs, settings), "member_id"
        ),
        regular_inputs,
        settings,
    )
    if not hot_member_ids:
        return report
    hot_inputs = _filter_by_members(inputs, hot_member_ids, listed=True)
    return report.union(
        _build_report_for_accounts(
            select_report_accounts(hot_inputs, settings), hot_inputs, settings
        )
    )


def _find_hot_members(inputs: ReportInputs, settings: Settings) -> list[int | None]:
    """Return member IDs with too many rows for one task. ``find_hot_keys`` caps the result size."""
    member_ids = (
        select_report_accounts(inputs, settings)
        .select("member_id")
        .union(inputs.contact_summary.select("member_id"))
        .union(inputs.profiles.select(id_value("member_id")))
    )
    return [
        row.member_id
        for row in find_hot_keys(member_ids, ["member_id"], _ORDINARY_ROWS).collect()
    ]


def _filter_by_members(
    inputs: ReportInputs, members: Sequence[int | None], listed: bool
) -> ReportInputs:
    """Filter the inputs to ``members`` if ``listed`` is true, otherwise to all other members."""
    non_null_ids = [member_id for member_id in members if member_id is not None]

    def build_filter(id_col: Column) -> Column:
        return (
            F.when(id_col.isNull(), None in members).otherwise(
                id_col.isin(non_null_ids)
            )
            == listed
        )

    numeric_id_filter = build_filter(F.col("member_id"))
    string_id_filter = build_filter(id_value("member_id"))
    conditions = {
        **dict.fromkeys(
            ["portfolio", "ledger", "contact_summary", "list_revesta", "list_acr"],
            numeric_id_filter,
        ),
        **dict.fromkeys(["enrolment", "profiles"], string_id_filter),
    }
    return replace(
        inputs,
        **{
            name: getattr(inputs, name).filter(condition)
            for name, condition in conditions.items()
        },
    )


def _build_report_for_accounts(
    accounts: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    report = accounts.distinct()
    for stage in STAGES:
        report = stage(report, inputs, settings)
    return project(report, [*report_date_columns(report), *report_schema(inputs).names])


def build_partial_report(
    inputs: ReportInputs, settings: Settings, *stages: Stage
) -> DataFrame:
    """Build the report using only the given stages. The result may contain duplicate rows.

    Views that count distinct members rather than rows use this to skip inputs they do not need.
    """
    report = select_report_accounts(inputs, settings)
    for stage in stages:
        report = stage(report, inputs, settings)
    return report


def report_schema(inputs: ReportInputs) -> StructType:
    """Return the schema of the 54 declared columns, with extra calendar columns after ``cut_day``."""
    base_schema = schemas.REPORT
    extra_fields = [
        field
        for field in inputs.cut_calendar.schema
        if field.name not in base_schema.names
    ]
    insert_index = base_schema.names.index("cut_day") + 1
    return schemas.schema(
        *base_schema[:insert_index], *extra_fields, *base_schema[insert_index:]
    )


def get_report_outputs(
    spark: SparkSession, output_dir: str, columns: StructType = schemas.REPORT
) -> OutputSet:
    """Return the set of published reports, with one output per ``report_date``."""
    output_schema = schemas.schema(*schemas.schema(report_date=schemas.DATE), *columns)
    return OutputSet(spark, f"{output_dir}/report", output_schema, "report_date")


def list_superseded_reports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the report and export folders superseded by a rerun, for use by a retention job."""
    return list_superseded_versions(spark, output_dir, "{report,export}/*")


def run_daily_job(
    inputs: ReportInputs, output_dir: str, settings: Settings
) -> DataFrame:
    """Save the extended ledger, publish the run date's report and return the published data.

    Both steps are idempotent, so the job can be rerun after a failure at any point.
    """
    validate_snapshot_date(inputs.portfolio, settings)
    spark = inputs.portfolio.sparkSession
    cohort = select_cohort(inputs.portfolio, settings)
    ledger = LedgerTable(spark, output_dir, inputs.ledger)
    inputs, _ = run_concurrently(
        spark, [partial(inputs.summarised, settings), partial(ledger.add, cohort)]
    )
    report = build_report(
        replace(inputs, ledger=ledger.rows(settings.run_date)), settings
    )
    return (
        get_report_outputs(spark, output_dir, report.schema)
        .table(settings.run_date)
        .publish(report)
    )


def export_report(report: DataFrame, output_dir: str, settings: Settings) -> DataFrame:
    """Export a report as CSV files named by run date and return the rows with ``export_name``."""
    export_name = settings.export_name
    headers = schemas.sheet_headers(report.columns, settings.organisation)
    exported = export_csv(report, f"{output_dir}/export/{export_name}", headers)
    return exported.selectExpr(f"{literal(export_name)} AS export_name", "*")


def export_manifest_path(
    spark: SparkSession, output_dir: str, settings: Settings
) -> str:
    """Return the path of the manifest listing the run date's CSV files for the contact centre."""
    return latest_manifest_path(spark, f"{output_dir}/export/{settings.export_name}")


def load_current_inputs(tables: Tables, settings: Settings) -> ReportInputs:
    """Load the current inputs for read-only jobs, extending the ledger without saving it."""
    inputs = ReportInputs.from_tables(tables).current()
    return replace(
        inputs, ledger=extend_ledger(inputs.ledger, inputs.portfolio, settings)
    )


def daily_report(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the whole daily job over the input tables and return the published report."""
    inputs = ReportInputs.from_tables(Tables(spark, tables_dir)).current()
    return run_daily_job(
        inputs, output_dir or new_scratch_path(spark, "daily"), settings
    )


def daily_report_text_dates(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job comparing dates as strings, to reproduce a report published that way."""
    return daily_report(
        spark, tables_dir, replace(settings, date_mode=DateMode.TEXT), output_dir
    )


def report_export(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export today's report as CSV with Spanish headers and return the exported rows."""
    report = build_report(
        load_current_inputs(Tables(spark, tables_dir), settings), settings
    )
    return export_report(
        report, output_dir or new_scratch_path(spark, "export"), settings
    )
