"""Test published outputs, scratch directories and the JDBC source."""

from __future__ import annotations

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from duewatch.plans.enrolment import get_latest_enrolment
from duewatch.sources import files
from duewatch.sources.outputs import OutputSet, OutputTable
from duewatch.streaming.changelog import ChangeLog
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value long", rows)


def test_output_table_ignores_uncommitted_versions(spark, tmp_path):
    root = tmp_path / "odd [name]"
    table = OutputTable(spark, str(root), make_key_value_df(spark).schema)
    assert collect_sorted_rows(table.latest()) == []
    table.publish(make_key_value_df(spark, ("a", 1)))
    writer_without_marker = make_key_value_df(spark, ("half", 0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(root / "edition=0000000002-stopped"))
    assert collect_sorted_rows(table.latest()) == [("a", 1)]

    table.publish(table.latest().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(table.latest()) == [("a", 2)]
    assert collect_sorted_rows(table.appended()) == [("a", 1), ("a", 2)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), make_key_value_df(spark).schema)
    for batch_id in (0, 1, 1):
        table.publish(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.appended()) == [("a", 0), ("a", 1)]


def test_output_set_overwrites_listed_partitions_even_with_no_rows(spark, tmp_path):
    outputs = OutputSet(spark, str(tmp_path), make_key_value_df(spark).schema, "key")
    outputs.publish(
        make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)), ["a", "b", "c"]
    )
    outputs.table("c").publish(make_key_value_df(spark, ("c", 2)).drop("key"))
    outputs.publish(make_key_value_df(spark, ("c", 3)), ["b", "c"])
    assert collect_sorted_rows(outputs.latest()) == [("a", 1), ("c", 3)]
    assert collect_sorted_rows(outputs.table("b").latest()) == []


@pytest.mark.parametrize(
    ("combine", "expected"),
    [
        (None, [("a", None), ("b", 5), (None, 4)]),
        ({"value": "sum(value)"}, [("a", 3), ("b", 5), (None, 7)]),
    ],
)
def test_change_log_merges_rows_across_compactions(spark, tmp_path, combine, expected):
    change_log = ChangeLog(
        spark,
        str(tmp_path),
        make_key_value_df(spark).schema,
        ["key"],
        combine,
        compact_every=2,
    )
    batches = [[("a", 1), ("b", 5)], [("a", 2), (None, 3)], [("a", None), (None, 4)]]
    for batch_id in (0, 1, 1, 2):
        change_log.save(make_key_value_df(spark, *batches[batch_id]), batch_id)
    assert collect_sorted_rows(change_log.read()) == expected
    assert not any(
        "changes/edition=0000000000" in file for file in change_log.read().inputFiles()
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert files.new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/duewatch-x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_scratch_path(make_fake_cluster_session({}), "x")


def test_scratch_paths_share_fallback_checkpoint_dir_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    scratch_paths = {files.new_scratch_path(session, "x") for _ in range(2)}
    assert len(checkpoint_dirs) == 1 and len(scratch_paths) == 2
    assert all(path.startswith(checkpoint_dirs[0]) for path in scratch_paths)


JOININGS = [
    *(
        (n, str(n % 20), datetime(2020, 1, 1) + timedelta(days=37 * n, microseconds=n))
        for n in range(40)
    ),
    (41, "007", datetime(2025, 3, 9, 23, 59)),
    (None, "7.0", None),
    (43, None, datetime(1970, 1, 1)),
    (43, "x", None),
]


@pytest.fixture(scope="module")
def joinings_url(spark, database_url):
    enrolment_df = make_df(
        spark, "SERIAL long, IDENT string, JOINED timestamp_ntz", JOININGS
    )
    enrolment_df.selectExpr("*", "date(JOINED) AS JOINED_DAY").write.jdbc(
        database_url, "JOININGS"
    )
    return database_url


def test_latest_enrolment_deduplicates_by_parsed_id(spark):
    latest_df = get_latest_enrolment(
        make_df(spark, "enrolment", [row[1:] for row in JOININGS])
    )
    actual = collect_sorted_rows(
        latest_df.filter("member_id <=> 7 OR member_id IS NULL"),
        "joined_at",
        "source_rows",
    )
    assert actual == [(datetime(1970, 1, 1), 2), (datetime(2025, 3, 9, 23, 59), 4)]
