"""Tests for distributed file listing on the executors."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyarrow import fs

from duewatch import Settings
from duewatch.plans.ingestion import read_latest_snapshots
from duewatch.sources import listing, workbooks
from duewatch.sources.drops import latest_delivery_path
from duewatch.sources.files import escape_glob
from duewatch.sources.listing import PATH_EXPR, list_entries
from tests.building import TODAY, account, write_files_in_order
from tests.comparing import collect_sorted_rows
from tests.spreadsheets import make_portfolio_sheet

FILES = [
    "north/acr/a.xlsx",
    "north/acr/_b",
    "north/acr/parts/c",
    "south/acr/.d",
    "s [1] 100%/l/é *.x",
    "e",
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("tree")
    write_files_in_order(root, {name: b"x" * size for size, name in enumerate(FILES)})
    (root / "south" / "vacant").mkdir()
    return root


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*/acr", [*FILES[:2], "north/acr/parts", FILES[3]]),
        ("{south,west}/*", [FILES[3], "south/vacant/"]),
        ("[!s]????/acr/*.xlsx", [FILES[0]]),
        (escape_glob("s [1] 100%") + "/*", [FILES[4]]),
        (escape_glob(FILES[4]), [FILES[4]]),
        ("[en]*", ["e", "north/acr"]),
        ("{north/acr/parts,south/a*,south/acr,west/acr,e}", [*FILES[2:4], "e"]),
        (
            "{" + escape_glob("s [1] 100%") + "/l,south/{acr,vacant}}",
            [*FILES[3:5], "south/vacant/"],
        ),
    ],
)
def test_globs_match_hidden_files_empty_files_and_empty_directories(
    spark, tree, pattern, expected
):
    paths = collect_sorted_rows(
        list_entries(spark, f"{tree}/{pattern}").selectExpr(PATH_EXPR)
    )
    assert paths == sorted((f"file:{tree}/{name}",) for name in expected)


@pytest.mark.parametrize(
    "pattern", ["west", "*/nothing", "e/*", "south/vacant/*", "{west/acr,e/*}"]
)
def test_unmatched_glob_raises(spark, tree, pattern):
    with pytest.raises(FileNotFoundError, match="no files at"):
        list_entries(spark, f"{tree}/{pattern}")


@pytest.mark.parametrize("is_mounted", [True, False])
def test_entries_include_size_and_mtime_on_any_arrow_filesystem(
    spark, tree, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setitem(
            listing._FILESYSTEM_CACHE,
            "file:",
            (fs.SubTreeFileSystem("/", fs.LocalFileSystem()), "."),
        )
    files = list_entries(spark, f"{tree}/north/acr").filter("NOT is_folder")
    expected = [("_b", 1, 2_000_000), ("a.xlsx", 0, 1_000_000)]
    assert (
        collect_sorted_rows(files, "file_name", "size", "modified_micros") == expected
    )


def test_hadoop_only_filesystem_is_read_through_spark(spark, tmp_path):
    files = {f"north/{n}.xlsx": make_portfolio_sheet(account(n)) for n in (2, 1)} | {
        "north/b.csv": b"x"
    }
    write_files_in_order(tmp_path, files | {"north/a.csv/part-0": b"x"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.offices.link./drops", f"file://{tmp_path}"
    )
    snapshots = read_latest_snapshots(
        spark, "viewfs://offices/drops/*", Settings(TODAY)
    )
    assert collect_sorted_rows(snapshots, "member_id") == [(1,)]
    assert (
        latest_delivery_path(spark, "viewfs://offices/drops/north", ".csv")
        == "viewfs://offices/drops/north/a.csv"
    )
    entries = list_entries(
        spark, "viewfs://offices/drops/{north/b*,north/b.csv,north/1.xlsx,west/acr}"
    )
    assert collect_sorted_rows(entries, "file_name") == [("1.xlsx",), ("b.csv",)]


def test_large_exports_from_one_office_are_balanced_across_tasks(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    large = make_portfolio_sheet(*map(account, range(50)))
    small = make_portfolio_sheet(account(1))
    exports = {f"capital/{number}.xlsx": large for number in range(cores)}
    write_files_in_order(
        tmp_path,
        exports | {f"town {number}/a.xlsx": small for number in range(15 * cores)},
    )

    def count_rows_per_task() -> list[int]:
        files = workbooks.scan_drop_folders(spark, f"{tmp_path}/*")
        decoded = workbooks.get_file_statuses(
            workbooks.decode_workbooks(files, {}, with_rows=False)
        )
        by_task = decoded.selectExpr(
            "spark_partition_id() AS task", "data_rows"
        ).groupBy("task")
        return [
            row_count for _, row_count in collect_sorted_rows(by_task.sum("data_rows"))
        ]

    assert count_rows_per_task() == [50 + 15] * cores
    monkeypatch.setattr(workbooks, "_BYTES_PER_TASK", 5 * workbooks._OPENING_BYTES)
    row_counts = count_rows_per_task()
    assert (
        len(row_counts) >= 3 * cores
        and sum(row_counts) == 65 * cores
        and max(row_counts) < 2 * 50
    )


def test_jvm_call_count_is_independent_of_directory_and_file_count(
    spark, tmp_path, monkeypatch
):
    gateway = spark.sparkContext._gateway._gateway_client
    send_command = gateway.send_command
    call_counts = []

    def send_and_count(command, *args, **kwargs):
        # Ignore Py4J memory commands ("m"): they only free objects and depend on Python GC timing.
        call_counts[-1] += not command.startswith("m")
        return send_command(command, *args, **kwargs)

    for num_offices, num_old_files in [(2, 1), (2, 1), (40, 100)]:
        root = tmp_path / str(len(call_counts))
        for office in range(num_offices):
            old_files = {
                f"{number}.xlsx": b"never opened" for number in range(num_old_files)
            }
            write_files_in_order(
                root / str(office),
                old_files | {"new.xlsx": make_portfolio_sheet(account(office))},
            )
        call_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(gateway, "send_command", send_and_count)
            snapshots = read_latest_snapshots(spark, f"{root}/*", Settings(TODAY))
        assert collect_sorted_rows(snapshots, "member_id") == [
            (office,) for office in range(num_offices)
        ]
    assert call_counts[2] == call_counts[1]
    assert len(list_entries(spark, f"{root}/*").inputFiles()) > 1
