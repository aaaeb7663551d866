"""Tests for reading CSV and Parquet deliveries from drop folders. The corrupt files are synthetic."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from duewatch import Settings, cli
from duewatch.operators.columns import SchemaError
from duewatch.plans.ingestion import read_location, read_latest_delivery
from duewatch.plans.report import get_report_outputs
from duewatch.sources.delimited import CSV_OPTIONS
from tests import worked_example as example
from tests.building import TODAY, write_files_in_order, make_df
from tests.comparing import collect_sorted_rows

SETTINGS = Settings(TODAY)
CSV_HEADER = b"cut_day,fall_day\n"


def test_reads_only_latest_delivery_by_mtime_then_name(spark, tmp_path):
    names = ["31-12-2099.csv", "b.CSV", "c.csv", "~$b.CSV", "b.csv.txt", "d.parquet"]
    write_files_in_order(
        tmp_path, dict.fromkeys(names, b"spoilt") | {"b.CSV": b"member_id\n7\n"}
    )
    (tmp_path / "c.csv").unlink()
    (tmp_path / "c.csv").hardlink_to(tmp_path / "b.CSV")
    name, df = read_latest_delivery(spark, str(tmp_path), ".csv", "list_acr", SETTINGS)
    assert (name, df.dtypes, collect_sorted_rows(df)) == (
        "b.CSV",
        [("member_id", "bigint")],
        [(7,)],
    )


@pytest.mark.parametrize(
    ("table", "text", "expected"),
    [
        (
            "segment_risk",
            'risk,other,segment\n" a ""b"", \\\nc\\",x, é \n"",,\n',
            [(" é ", ' a "b", \\\nc\\'), (None, None)],
        ),
        (
            "cut_calendar",
            "\ufeffCaida,nota,Dia_Corte\r\n6,x,05\r\nsoon,,7.5\r\n",
            [(5, 6, "x"), (None,) * 3],
        ),
        (
            "enrolment",
            "member_id,joined_at\n007,2020-01-02 03:04\n",
            [("007", datetime(2020, 1, 2, 3, 4))],
        ),
        ("profiles", "strIdentificacion,strAgrupacionPerfil\n", []),
    ],
)
def test_csv_columns_are_resolved_by_name_or_source_header_and_cast(
    spark, tmp_path, table, text, expected
):
    write_files_in_order(tmp_path, {"today.csv": text.encode()})
    assert (
        collect_sorted_rows(
            read_location(spark, f"{tmp_path}/today.csv", table, SETTINGS)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        (
            {"in/old.csv": CSV_HEADER, "in/a.csv": b"cut_day\n5\n"},
            SchemaError,
            "a.csv.*no column fall_day",
        ),
        ({"in/a.csv": CSV_HEADER + b"5,6\n10"}, Py4JJavaError, "MALFORMED"),
        (
            {
                "in/a.csv/1": CSV_HEADER + b"5,6",
                "in/a.csv/2": b"fall_day,cut_day\n6,5\n",
            },
            Py4JJavaError,
            "header",
        ),
        ({"in/old.csv": CSV_HEADER, "in/a.csv": b""}, SchemaError, "a.csv"),
        (
            {"in/~$a.csv": b"lock", "in/a.txt": b"note"},
            FileNotFoundError,
            "no .csv delivery in .*/in",
        ),
    ],
)
def test_invalid_or_missing_delivery_raises(spark, tmp_path, files, error, message):
    write_files_in_order(tmp_path, files)
    with pytest.raises(error, match=message):
        read_location(spark, f"{tmp_path}/in/*.csv", "cut_calendar", SETTINGS)


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_partially_written_delivery_raises(spark, tmp_path, kind):
    first_part = make_df(spark, "cut_calendar", [(5, 6)])
    first_part.write.format(kind).option("header", "true").save(
        f"{tmp_path}/today.{kind}"
    )
    write_files_in_order(tmp_path, {f"today.{kind}/_temporary/0/part-00001": b"half"})
    with pytest.raises(
        FileNotFoundError, match=f"no complete delivery at .*today.{kind}"
    ):
        read_location(spark, f"{tmp_path}/*.{kind}", "cut_calendar", SETTINGS)


@pytest.mark.parametrize("lacking", ["a", "c"])
def test_parquet_part_missing_required_column_raises(spark, tmp_path, lacking):
    delivery_dir = tmp_path / "año 1+1 100%.parquet"
    delivery_dir.mkdir()
    pq.write_table(pa.table({"Dia_Corte": [5], "Caida": [6]}), delivery_dir / "b")
    pq.write_table(pa.table({"Dia_Corte": [10]}), delivery_dir / lacking)
    with pytest.raises(SchemaError, match="100%.parquet.*no column (Caida|fall_day)"):
        read_location(spark, f"{tmp_path}/*.parquet", "cut_calendar", SETTINGS)


def test_partitioned_parquet_allows_schema_drift_in_unused_columns(spark, tmp_path):
    parts = {
        "risk=high": {"segment": ["a"], "note": ["x"]},
        "risk=low": {"SEGMENT": ["b"]},
    }
    for partition, columns in parts.items():
        (tmp_path / "today.parquet" / partition).mkdir(parents=True)
        pq.write_table(
            pa.table(columns), tmp_path / "today.parquet" / partition / "part"
        )
    risks = read_location(spark, f"{tmp_path}/*.parquet", "segment_risk", SETTINGS)
    assert collect_sorted_rows(risks) == [("a", "high"), ("b", "low")]


@pytest.mark.parametrize(("kind", "options"), [("csv", CSV_OPTIONS), ("parquet", {})])
def test_daily_job_reads_all_feeds_from_drop_folders(
    spark, tmp_path, monkeypatch, kind, options
):
    for name, rows in example.TABLES.items():
        write_files_in_order(tmp_path / name, {f"yesterday.{kind}": b"spoilt"})
        delivery_df = make_df(spark, name, rows).drop("snapshot_date").coalesce(2)
        delivery_df.write.format(kind).options(**options).save(
            f"{tmp_path}/{name}/today.{kind}"
        )
    locations = [
        f"--location={name}={tmp_path}/{name}/*.{kind}" for name in example.TABLES
    ]
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        [
            "daily",
            f"--tables={tmp_path}",
            f"--output={tmp_path}/out",
            f"--run-date={TODAY}",
            *locations,
        ]
    )
    published = get_report_outputs(spark, f"{tmp_path}/out").latest()
    assert collect_sorted_rows(
        published, *example.CHECKED_COLUMNS
    ) == example.report_rows(example.EXPECTED_CALENDAR_MODE)
