from __future__ import annotations

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from driftline.execution import materialize
from driftline.operators.versions import upsert_rows
from driftline.session import get_shared_folder, session_settings
from driftline.sources import table as table_module
from driftline.sources.store import Store, read_table
from driftline.sources.table import MissingTableError
from driftline.streaming.runner import run_stream
from tests.market import make_bar, day_millis, history, minute_timestamp, values
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    stopped_before_commit,
    write_tables,
)

KEYED_SCHEMA = "k string, v int"


def test_setup_and_seed_preserve_existing_rows(spark, tmp_path, store_dir):
    bars = [make_bar(1, 0), make_bar(1, 0), make_bar(None, 1, " 2 ")]
    store = (
        Store(spark, store_dir)
        .setup()
        .seed(write_tables(tmp_path / "first", instruments=[(1, "A ")], bars=bars))
    )
    store.setup().seed(
        write_tables(tmp_path / "second", instruments=[(2, "B")], bars=[])
    )
    assert_same_rows(read_table(spark, store_dir, "bars"), bars)
    assert_same_rows(read_table(spark, store_dir, "instruments"), [(1, "A ")])


def test_missing_table_raises(spark, tmp_path, store_dir):
    with pytest.raises(MissingTableError):
        Store(spark, store_dir).bars.read()
    with pytest.raises(MissingTableError, match="bars"):
        Store(spark, store_dir).seed(write_tables(tmp_path, instruments=[]))


def test_uncommitted_write_is_not_visible(spark, store_dir):
    table = Store(spark, store_dir).table("numbers", KEYED_SCHEMA)
    table.append(make_df(spark, [("a", 1)], KEYED_SCHEMA))
    with stopped_before_commit(store_dir, "numbers"):
        table.append(make_df(spark, [("b", 2)], KEYED_SCHEMA))
    table.append(make_df(spark, [("c", 3)], KEYED_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


def test_upserts_replace_by_key_and_compact_without_deleting_files(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 3)
    table = Store(spark, store_dir).table("numbers", KEYED_SCHEMA, key=["k"])
    expected = {}
    files = set()
    for updates in [
        {"a": 1, "b": 1},
        {"b": None, "c": 2},
        {"c": 0},
        {"a": 4},
        {"d": 5},
    ]:
        table.upsert(make_df(spark, updates.items(), KEYED_SCHEMA))
        expected |= updates
        assert_same_rows(table.read(), list(expected.items()))
        assert files < (files := set(Path(store_dir).rglob("*")))
    assert len(table.versions()) == 2


def test_tiered_compaction_does_not_duplicate_appended_rows(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "APPENDS_PER_MERGE", 2)
    store = Store(spark, store_dir)
    rows = [("a", i // 2) for i in range(7)]
    input_dir_counts = []
    table = store.table("numbers", KEYED_SCHEMA)
    for count, row in enumerate(rows, 1):
        assert_same_rows(table.append(make_df(spark, [row], KEYED_SCHEMA)), [row])
        assert_same_rows(table.read(), rows[:count])
        input_dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert input_dir_counts == [1, 2, 2, 3, 2, 3, 3]
    markers = [
        marker.name for marker in Path(store_dir, "numbers", "commits").glob("[0-9]*")
    ]
    for df in (
        table.read_marked(markers),
        table.read_own(),
        store.published("numbers"),
    ):
        assert_same_rows(df, rows)
    assert_same_rows(table.read_added(after=table.versions()[3]), rows[4:])


def test_interrupted_compaction_is_retried_without_data_loss(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "APPENDS_PER_MERGE", 2)
    table = Store(spark, store_dir).table("numbers", KEYED_SCHEMA, part=F.col("v") % 2)
    rows = [("a", n) for n in range(5)]
    create_marker = table_module.create_marker

    def skip_first_compaction_marker(session, location: str) -> None:
        if not location.endswith("/4-merged-2"):
            create_marker(session, location)

    monkeypatch.setattr(table_module, "create_marker", skip_first_compaction_marker)
    for count, row in enumerate(rows, 1):
        written_df = table.append(make_df(spark, [row], KEYED_SCHEMA))
        assert_same_rows(table.read(), rows[:count])
    assert [marker.name for marker in Path(store_dir).rglob("[0-9]*-merged-*")] == [
        "7-merged-2"
    ]
    assert_same_rows(table.read(near=written_df), rows[::2])


def test_stream_reads_compacted_appends_exactly_once(spark, store_dir, monkeypatch):
    monkeypatch.setattr(table_module, "APPENDS_PER_MERGE", 2)
    store = Store(spark, store_dir)
    rows = [(instrument_id, "A") for instrument_id in range(4)]
    seen = []
    for new_rows in (rows[:2], rows[2:]):
        for row in new_rows:
            store.instruments.append(make_df(spark, [row], "instruments"))
        run_stream(
            store,
            "copy",
            store_dir,
            "instruments",
            lambda batch_df: seen.extend(collect_rows(batch_df)),
            files_per_batch=1,
        )
    assert sorted(seen) == rows


def test_upsert_rewrites_only_affected_month_partitions(spark, store_dir, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    table = Store(spark, store_dir).spot_bars
    expected = {}
    for batch_id, days in enumerate([range(70), [70], [69], [3], [], [71]]):
        rows = [
            ("A", "1d", day_millis(day), *values(batch_id), minute_timestamp(0))
            for day in days
        ]
        written_df = table.upsert(make_df(spark, rows, "spot_bars"))
        expected |= {day_millis(day): str(batch_id) for day in days}
        assert_same_rows(
            table.read().select("opentime", "closeprice"), list(expected.items())
        )
    partitions = sorted(
        f"{path.parent.name[-1]}/{path.name[-2:]}"
        for path in Path(store_dir).rglob("part=*")
    )
    assert partitions == [
        "1/01",
        "1/02",
        "1/03",
        "2/03",
        "3/03",
        "4/03",
        "5/01",
        "7/01",
        "8/03",
    ]
    assert table.read(near=written_df).count() == 13


def test_upsert_rows_with_auto_broadcast_disabled(spark):
    schema = "k string, t int, v string"
    existing = {(series, time): "old" for series in "abc" for time in range(6)}
    updates = {("a", 2): "new", ("a", 4): None, ("b", 9): "new", ("d", 0): "new"}
    rows = [
        [(*key, value) for key, value in table.items()]
        for table in (existing, updates, existing | updates)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = upsert_rows(
            make_df(spark, rows[0], schema), make_df(spark, rows[1], schema), ["k", "t"]
        )
        assert_same_rows(merged_df, rows[2])


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    materialized_df = materialize(
        read_table(spark, write_tables(tmp_path, instruments=[(1, "A")]), "instruments")
    )
    write_tables(tmp_path, instruments=[(2, "changed")])
    assert_same_rows(materialized_df, [(1, "A")])
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


def test_cluster_requires_checkpoint_dir():
    def make_stub_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session({}))
