"""Tests for workbook selection, validation and decoding. The corrupt files are synthetic."""

from __future__ import annotations

import os

import pytest

from duewatch import Settings, schemas
from duewatch.operators.columns import SchemaError
from duewatch.plans import duckdb_sql, ingestion
from duewatch.sources import workbooks
from duewatch.sources.drops import latest_delivery_path
from duewatch.sources.outputs import read_latest
from duewatch.sources.tables import Tables
from duewatch.steps import storage
from tests.building import TODAY, account, attempt, write_files_in_order, write_tables
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    get_sample_tables_dir,
)
from tests.spreadsheets import (
    RawCell,
    make_contact_sheet,
    make_workbook_row,
    make_rows_with_header,
    make_portfolio_sheet,
    sheet,
    make_workbook,
)


def rejected(spark, output_dir):
    return collect_sorted_rows(
        read_latest(spark, f"{output_dir}/rejected"), "path", "verdict"
    )


def test_selects_latest_workbook_by_modification_time_then_path(spark, tmp_path):
    modified_hours = {"a.xlsx": 1, "c.xlsx": 2, "b.XLSX": 2, "d.csv": 3, "~$b.xlsx": 4}
    files = [
        *(
            make_workbook_row(f"o/acr/{name}", b"", hour)
            for name, hour in modified_hours.items()
        ),
        make_workbook_row("p/acr/x.txt", b""),
    ]
    tables_dir = write_tables(tmp_path, workbooks=files)
    latest_df = ingestion.newest_workbook_per_folder(spark, tables_dir)
    assert collect_sorted_rows(latest_df, "workbook_count", "path") == [
        (0, None),
        (3, "o/acr/b.XLSX"),
    ]


def test_selects_latest_file_on_disk(spark, tmp_path):
    for mtime, name in [
        (1, "a.xlsx"),
        (2, "b.XLSX"),
        (2, "bb.xlsx"),
        (3, "c.csv"),
        (4, "~$a.xlsx"),
    ]:
        (tmp_path / name).write_bytes(make_portfolio_sheet(account(1, zone=name)))
        os.utime(tmp_path / name, (mtime, mtime))
    assert latest_delivery_path(spark, str(tmp_path), ".xlsx").endswith("/b.XLSX")
    snapshot_df = ingestion.read_latest_snapshots(spark, str(tmp_path), Settings(TODAY))
    assert collect_sorted_rows(snapshot_df, "zone") == [("b.XLSX",)]
    with pytest.raises(FileNotFoundError):
        latest_delivery_path(spark, str(tmp_path), ".parquet")


def test_validation_returns_verdict_for_each_workbook(spark, tmp_path):
    valid_xlsx = sheet(["extra", "Cedula"], [None, 1], ["  "], ["x"])
    cases = {
        "o/revesta/good.xlsx": (valid_xlsx, "ok", None, 2),
        "o/revesta/empty.xlsx": (b"", "damaged", None, None),
        "o/revesta/cut.xlsx": (valid_xlsx[:-40], "damaged", None, None),
        "o/revesta/flipped.xlsx": (
            valid_xlsx[:80] + bytes(30) + valid_xlsx[110:],
            "damaged",
            None,
            None,
        ),
        "o/revesta/bad_xml.xlsx": (
            sheet(["Cedula"], [1], [RawCell("><v>")]),
            "damaged",
            None,
            None,
        ),
        "o/revesta/bad_string.xlsx": (
            sheet(["Cedula"], [RawCell('t="s"><v>9</v>')]),
            "damaged",
            None,
            None,
        ),
        "o/revesta/low_header.xlsx": (
            sheet([], ["Cedula"]),
            "missing_headers",
            "Cedula",
            1,
        ),
        "o/profile/misspelt.xlsx": (
            sheet(["stridentificacion"]),
            "missing_headers",
            "strAgrupacionPerfil|strIdentificacion",
            0,
        ),
        "o/relief/misnamed.xlsx": (
            make_workbook({"Data Simulador": []}),
            "missing_sheet",
            None,
            None,
        ),
        "o/other/any.xlsx": (valid_xlsx, "ok", None, 2),
    }
    rows = [make_workbook_row(path, content) for path, (content, *_) in cases.items()]
    tables_dir = write_tables(
        tmp_path, workbooks=[*rows, make_workbook_row("o/acr/~$lock.xlsx", b"lock")]
    )
    validation_df = ingestion.workbook_validation(spark, tables_dir).drop("feed")
    assert collect_sorted_rows(validation_df) == sort_rows(
        (path, *expected) for path, (_, *expected) in cases.items()
    )


def test_portfolio_round_trips_regardless_of_column_order_and_string_storage(
    spark, awkward_tables, tmp_path
):
    columns = schemas.PORTFOLIO_SHEET.names
    rows = Tables(spark, awkward_tables).read("portfolio").toArrow().to_pylist()
    files = [
        make_workbook_row(
            "a/portfolio/new.xlsx",
            make_workbook(
                {"Data": make_rows_with_header(columns, rows), "Notes": [["x"]]}
            ),
        ),
        make_workbook_row(
            "b/portfolio/new.xlsx",
            make_workbook(
                {"Data": make_rows_with_header(columns[::-1], rows)}, shared=False
            ),
        ),
    ]

    def normalize_cell(value):
        return (value.strip(" ") or None) if isinstance(value, str) else value

    expected = [
        (file["path"], row_number, *(normalize_cell(row[name]) for name in columns))
        for file in files
        for row_number, row in enumerate(rows, 2)
    ]
    portfolio_df = ingestion.ingest_portfolio_workbooks(
        spark, write_tables(tmp_path, workbooks=files)
    )
    assert collect_sorted_rows(portfolio_df) == sort_rows(expected)


def test_does_not_fall_back_to_older_file_when_latest_is_rejected(spark, tmp_path):
    rows_without_team = make_rows_with_header(
        schemas.PORTFOLIO_SHEET.names[:-1],
        [account("007", age_today="dos", member_age=2.5)],
    )
    files = [
        make_workbook_row(
            "a/portfolio/old.xlsx", make_portfolio_sheet(account(1)), hour=1
        ),
        make_workbook_row("a/portfolio/new.xlsx", b"cut off", hour=2),
        make_workbook_row("b/portfolio/new.xlsx", sheet(*rows_without_team)),
        make_workbook_row("c/portfolio/notes.txt", b""),
    ]
    tables_dir = write_tables(tmp_path, workbooks=files)
    for _ in range(2):
        portfolio_df = ingestion.ingest_portfolio_workbooks(
            spark, tables_dir, output_dir=str(tmp_path)
        )
    columns = ("member_id", "age_today", "member_age", "team")
    assert collect_sorted_rows(portfolio_df, *columns) == [(7, None, None, None)]
    expected_rejections = [
        ("a/portfolio/new.xlsx", "damaged"),
        ("c/portfolio", "no_workbook"),
    ]
    assert rejected(spark, tmp_path / "portfolio_workbooks") == expected_rejections

    all_rows_df = storage.portfolio_sheet_rows(
        spark, tables_dir, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(all_rows_df, "member_id") == [(1,), (7,)]
    assert rejected(spark, tmp_path / "portfolio_sheet_rows") == expected_rejections
    raw_text_df = storage.portfolio_sheet_texts(spark, tables_dir)
    assert collect_sorted_rows(raw_text_df, "age_today") == [("1",), ("dos",)]


def test_reads_contact_cells_as_strings(spark, tmp_path):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t> NO </t></r><r><t>CONTESTA</t></r><rPh><t>x</t></rPh></is>'
    )
    expected_by_cell = {
        "007": "007",
        7: "7",
        True: "TRUE",
        " a\n": "a\n",
        "a_x000D_b_x005F_x000D_": "a\rb_x000D_",
        "  ": None,
        rich_text_cell: "NO CONTESTA",
        RawCell('s="1"><v>45843</v>'): "45843",
        RawCell('t="e"><v>#N/A</v>'): None,
        RawCell('t="str"><f>A1</f><v> result </v>'): "result",
        RawCell("><f>1+1</f>"): None,
    }
    duplicate_header_rows = [
        [*row, extra_cell]
        for row, extra_cell in zip(
            make_rows_with_header(schemas.CONTACT_SHEET.names, [attempt("left")]),
            ["identificacion_deudor", "right"],
            strict=True,
        )
    ]
    files = [
        make_workbook_row(
            "a/contacts/1.xlsx", make_contact_sheet(*map(attempt, expected_by_cell))
        ),
        make_workbook_row("a/contacts/2.xlsx", sheet(*duplicate_header_rows), hour=9),
    ]
    contacts_df = ingestion.ingest_contact_workbooks(
        spark, write_tables(tmp_path, workbooks=files)
    )
    assert [row[2] for row in collect_sorted_rows(contacts_df)] == [
        *expected_by_cell.values(),
        "left",
    ]


def test_normalizes_member_list_ids_into_one_column(spark, tmp_path):
    files = [
        make_workbook_row(
            "a/revesta/x.xlsx",
            sheet(["Cedula", "strAgrupacionPerfil"], [1, "ignored"], ["x"]),
        ),
        make_workbook_row("a/acr/x.xlsx", sheet(["ASO_IDENTIFICACION"], ["002"])),
        make_workbook_row(
            "a/profile/x.xlsx",
            sheet(["strAgrupacionPerfil", "strIdentificacion"], ["P", "3.0"]),
        ),
        make_workbook_row("b/acr/x.xlsx", sheet(["ASO_IDENTIFICACION"])),
    ]
    member_lists_df = ingestion.ingest_member_lists(
        spark, write_tables(tmp_path, workbooks=files)
    )
    expected = [
        ("acr", 2, None),
        ("profile", 3, "P"),
        ("revesta", 1, None),
        ("revesta", None, None),
    ]
    assert (
        collect_sorted_rows(member_lists_df, "feed", "member_id", "profile_group")
        == expected
    )


def test_named_sheet_ingestion_preserves_cell_positions(spark, tmp_path):
    offers_xlsx = make_workbook(
        {
            "Notas": [["n"], [1]],
            "DATA SIMULADOR": [["A", None, "C"], [], [None, 1.5, False]],
        }
    )
    files = [
        make_workbook_row("a/relief/x.xlsx", offers_xlsx),
        make_workbook_row("b/relief/x.xlsx", sheet(["A"], [1])),
    ]
    tables_dir = write_tables(tmp_path, workbooks=files)
    expected = [
        ("a/relief/x.xlsx", 3, 2, None, "1.5"),
        ("a/relief/x.xlsx", 3, 3, "C", "FALSE"),
    ]
    cells_df = ingestion.ingest_named_sheet(spark, tables_dir, output_dir=str(tmp_path))
    assert collect_sorted_rows(cells_df) == expected
    assert rejected(spark, tmp_path / "relief_sheets") == [
        ("b/relief/x.xlsx", "missing_sheet")
    ]
    all_cells_df = storage.relief_sheet_cells(
        spark, tables_dir, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(all_cells_df) == expected
    assert rejected(spark, tmp_path / "relief_sheet_cells") == [
        ("b/relief/x.xlsx", "missing_sheet")
    ]


def test_files_on_disk_are_not_silently_skipped(spark, tmp_path):
    old_xlsx = make_portfolio_sheet(account(1))
    files = {
        **{
            f"{office}/old.xlsx": old_xlsx
            for office in ("empty", "hidden [x]", "odd name")
        },
        "empty/new.xlsx": b"",
        "hidden [x]/_new.xlsx": make_portfolio_sheet(account(2)),
        "odd name/100% {new}, #2.xlsx": make_portfolio_sheet(account(3)),
        "locked/~$new.xlsx": old_xlsx,
    }
    write_files_in_order(tmp_path / "in", files)
    (tmp_path / "in" / "vacant").mkdir()
    snapshots_df = ingestion.read_latest_snapshots(
        spark, f"{tmp_path}/in/*", Settings(TODAY), str(tmp_path)
    )
    assert collect_sorted_rows(snapshots_df, "member_id") == [(2,), (3,)]
    expected_rejections = {
        "empty/new.xlsx": "damaged",
        "locked": "no_workbook",
        "vacant": "no_workbook",
    }
    assert dict(rejected(spark, tmp_path)) == {
        f"file:{tmp_path}/in/{k}": v for k, v in expected_rejections.items()
    }


@pytest.mark.parametrize(
    "files", [{}, {"in/~$a.xlsx": b"lock"}, {"in/a.xlsx": b"cut off"}]
)
def test_raises_when_no_snapshot_is_readable(spark, tmp_path, files):
    write_files_in_order(tmp_path, files)
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/in"):
        ingestion.read_latest_snapshots(spark, f"{tmp_path}/in", Settings(TODAY))


def test_reads_only_selected_files_and_decodes_each_once(spark, tmp_path):
    write_files_in_order(
        tmp_path,
        {
            f"{office}/relief/{stem}.xlsx": sheet([])
            for stem in ("old", "new")
            for office in "ab"
        },
    )
    disk_files_df = workbooks.scan_drop_folders(spark, f"{tmp_path}/*/*")
    for old_path in tmp_path.glob("*/relief/old.xlsx"):
        old_path.unlink()
    table_files_df = Tables(spark, get_sample_tables_dir("sf0.1")).read("workbooks")
    for files_df in (table_files_df, disk_files_df):
        decoded_df = workbooks.decode_workbooks(
            ingestion.select_workbooks(files_df, ["relief"]), {}
        )
        assert (
            len(set(collect_sorted_rows(decoded_df.selectExpr("spark_partition_id()"))))
            > 1
        )
        plan = (
            workbooks.explode_cells(decoded_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert plan.count("MapInArrow") == 1
    assert [
        path.rpartition("/")[2] for (path,) in collect_sorted_rows(decoded_df, "path")
    ] == ["new.xlsx"] * 2


def test_reads_feed_from_single_file_or_arbitrarily_named_directory(spark, tmp_path):
    def read_table(location, table_name):
        return ingestion.read_workbook_table(
            spark, f"{tmp_path}/{location}", table_name, Settings(TODAY)
        )

    files = {
        "log/1.xlsx": make_contact_sheet(attempt("01")),
        "log/2.xlsx": make_contact_sheet(attempt("02")),
        "cuts/old.xlsx": sheet(["Dia_Corte", "Caída"], [5, 6]),
        "cuts/new.xlsx": sheet(["días de gracia", "Caida", "Dia_Corte"], [-2, 3, 5]),
    }
    write_files_in_order(tmp_path, files)
    assert collect_sorted_rows(read_table("log/1.xlsx", "contacts"), "debtor_id") == [
        ("01",)
    ]
    assert collect_sorted_rows(read_table("log", "contacts"), "debtor_id") == [
        ("01",),
        ("02",),
    ]
    [calendar_row] = read_table("cuts", "cut_calendar").collect()
    assert calendar_row.asDict() == {
        "cut_day": 5,
        "fall_day": 3,
        "días de gracia": "-2",
    }
    with pytest.raises(SchemaError, match="cuts/old.xlsx.*Caida"):
        read_table("cuts/old.xlsx", "cut_calendar")


def test_lookup_overwrite_is_all_or_nothing(spark, tmp_path):
    def write_and_load_lookups(**files):
        write_files_in_order(
            tmp_path, {f"{name}.xlsx": content for name, content in files.items()}
        )
        locations = {name: f"{tmp_path}/{name}.xlsx" for name in files}
        return collect_sorted_rows(
            ingestion.load_lookups(spark, locations, f"{tmp_path}/out", Settings(TODAY))
        )

    def read_saved_lookups():
        return [
            collect_sorted_rows(read_latest(spark, f"{tmp_path}/out/{name}"))
            for name in ("cut_calendar", "segment_risk")
        ]

    calendar_headers = ["Caida", "nota", "Dia_Corte"]
    risk_headers = ["Segmentacion", "Riesgo", "ignored"]
    loaded_rows = write_and_load_lookups(
        cut_calendar=sheet(calendar_headers, [6, " seen ", 5], ["soon", None, "10"]),
        segment_risk=sheet(
            risk_headers, ["A", "Riesgo Alto", 1], ["A", "Riesgo Alto", 2]
        ),
    )
    assert loaded_rows == [
        ("cut_calendar", 5, 6, "seen", None, None),
        ("cut_calendar", 10, None, None, None, None),
        *[("segment_risk", None, None, None, "A", "Riesgo Alto")] * 2,
    ]
    write_and_load_lookups(
        cut_calendar=sheet(["Dia_Corte", "Caida"], [20, 21]),
        segment_risk=sheet(risk_headers),
    )
    assert read_saved_lookups() == [[(20, 21)], []]
    with pytest.raises(SchemaError, match="Riesgo"):
        write_and_load_lookups(
            cut_calendar=sheet(calendar_headers, [1, 1, 1]),
            segment_risk=sheet(["Segmentacion"]),
        )
    assert read_saved_lookups() == [[(20, 21)], []]


def test_report_from_workbooks_matches_report_from_ingested_rows(spark, tmp_path):
    source_dir = get_sample_tables_dir("sf0.01")

    def ingest_rows(job):
        return [
            {**row, "snapshot_date": TODAY}
            for row in job(spark, source_dir).toArrow().to_pylist()
        ]

    member_list_rows = ingest_rows(ingestion.ingest_member_lists)
    passthrough_tables = (
        "ledger",
        "cut_calendar",
        "segment_risk",
        "response_map",
        "enrolment",
    )
    tables_dir = write_tables(
        tmp_path,
        portfolio=ingest_rows(ingestion.ingest_portfolio_workbooks),
        contacts=ingest_rows(ingestion.ingest_contact_workbooks),
        list_revesta=[row for row in member_list_rows if row["feed"] == "revesta"],
        list_acr=[row for row in member_list_rows if row["feed"] == "acr"],
        profiles=[
            {**row, "member_id": str(row["member_id"])}
            for row in member_list_rows
            if row["feed"] == "profile"
        ],
        **{
            name: Tables(spark, source_dir).read(name).toArrow().to_pylist()
            for name in passthrough_tables
        },
    )
    report_df = ingestion.daily_report_from_workbooks(spark, source_dir)
    assert not report_df.filter(
        "contact_count > 0 AND profile_group IS NOT NULL"
    ).isEmpty()
    assert_matches_sql(report_df, duckdb_sql.DAILY_REPORT, tables_dir)
