from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from graphsync import NODE, GraphStore, read_shards
from graphsync.session import get_scratch_folder
from graphsync.sources.footers import group_paths_by_schema
from graphsync.sources.runs import Run, count_by_value
from graphsync.sources.shards import MissingColumnError
from graphsync.sources.snapshots import ConcurrentModificationError, Snapshot
from tests.helpers import make_df, collect_sorted_rows, write_file

NODE_STRING_SCHEMA = "nodelabel string, nodename string, properties string"


@pytest.fixture
def shards(tmp_path) -> list[str]:
    folder = tmp_path / "nightly export"
    return [
        write_file(
            folder / "0.parquet",
            NODE.export_schema,
            [("user", "a", "[]", 1), ("user", "twice", None, 2)],
        ),
        write_file(
            folder / "1.parquet",
            "timestamp int, properties string, nodename string, nodelabel string",
            [(2, None, "twice", "user")],
        ),
        write_file(
            folder / "2.parquet",
            f"{NODE_STRING_SCHEMA}, timestamp string",
            [("user", "b", "[]", " 3 "), ("user", "c", "[]", "x")],
        ),
        write_file(
            folder / "3.parquet",
            f"{NODE_STRING_SCHEMA}, timestamp double",
            [("user", "d", "[]", -4.75)],
        ),
        write_file(
            folder / "late" / "4.parquet",
            f"{NODE_STRING_SCHEMA}, extra int, timestamp bigint",
            [("user", "e", "[]", 0, 5)],
        ),
        write_file(folder / "5.parquet", NODE.export_schema, []),
    ]


SHARD_ROWS = [
    *(("user", name, "[]", ts) for name, ts in zip("abcde", [1, 3, None, -4, 5])),
    *[("user", "twice", None, 2)] * 2,
]


def test_shards_with_different_schemas_are_unioned_by_name(spark, shards):
    assert collect_sorted_rows(read_shards(spark, shards, NODE)) == SHARD_ROWS


@pytest.mark.parametrize("extra_files", [1, 40])
def test_validates_schema_of_each_file_in_folder(spark, shards, extra_files):
    folder = Path(shards[0]).parent
    for i in range(extra_files):
        write_file(folder / f"odd [name] {i}%.parquet", NODE.export_schema, [])
    assert collect_sorted_rows(read_shards(spark, str(folder), NODE)) == SHARD_ROWS

    write_file(folder / "short.parquet", NODE_STRING_SCHEMA, [("user", "f", "[]")])
    with pytest.raises(
        MissingColumnError, match=r"short\.parquet has no column 'timestamp'"
    ):
        read_shards(spark, str(folder), NODE)


def test_infers_schema_once_for_files_with_same_schema(spark, tmp_path, monkeypatch):
    uris = [
        Path(
            write_file(tmp_path / f"part {n}.parquet", NODE.export_schema, [])
        ).as_uri()
        for n in range(40)
    ]
    inferred_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: inferred_paths.append(path) or read_parquet(reader, path),
    )
    assert [len(paths) for paths in group_paths_by_schema(spark, uris).values()] == [40]
    assert len(inferred_paths) == 1


def test_hadoop_only_filesystem_does_not_trigger_one_job_per_file(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shards.link./export", tmp_path.as_uri()
    )
    tracker = spark.sparkContext.statusTracker()
    job_counts = {}
    for n_files in (40, 120):
        for i in range(n_files):
            write_file(tmp_path / f"{i}.parquet", NODE.export_schema, [])
        last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        read_shards(spark, "viewfs://shards/export", NODE)
        job_counts[n_files] = max(tracker.getJobIdsForGroup()) - last_job_id
    assert max(job_counts.values()) < 10

    write_file(tmp_path / "short.parquet", NODE_STRING_SCHEMA, [])
    with pytest.raises(
        MissingColumnError, match=r"short\.parquet has no column 'timestamp'"
    ):
        read_shards(spark, "viewfs://shards/export", NODE)


def test_empty_shard_list_returns_empty_dataframe(spark):
    df = read_shards(spark, [], NODE)
    assert (df.columns, df.count()) == (list(NODE.record_columns), 0)


def test_run_write_collects_counts_and_partitions_output(spark, tmp_path):
    run = Run(spark, str(tmp_path))
    df = make_df(spark, "n int, side string", [(1, "left"), (2, "left"), (3, "right")])
    output = run.write(
        "numbers",
        df,
        count_by_value("side", "left", "middle"),
        only=df.n > 1,
        split_by="side",
    )
    run.report()
    assert json.loads(Path(run.folder, "report.json").read_text()) == {
        "numbers": {"rows": 3, "left": 2, "middle": 0}
    }
    assert (
        collect_sorted_rows(output.part("left")),
        collect_sorted_rows(output.part("middle")),
    ) == ([(2,)], [])


def test_advance_deletes_only_previous_checkpoints_of_same_run(spark, tmp_path):
    run = Run(spark, str(tmp_path))
    other_run = Run(spark, str(tmp_path))
    first = run.advance("t", spark.range(1))
    other_output = other_run.advance("t", spark.range(1))
    second = run.advance("t", first.table)
    assert [Path(output.path).exists() for output in (first, second, other_output)] == [
        False,
        True,
        True,
    ]


def test_snapshot_opens_latest_or_requested_version(spark, tmp_path):
    for version in range(1, 20):
        Snapshot.open(spark, str(tmp_path)).publish({"t": [f"folder {version}"]})
        assert Snapshot.open(spark, str(tmp_path)).version == version
    assert Snapshot.open(spark, str(tmp_path), version=7).folders("t") == ["folder 7"]


def test_second_concurrent_edit_is_rejected(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    first = store.edit(create=True)
    second = store.edit(create=True)
    first.publish(spark.range(0))
    with pytest.raises(ConcurrentModificationError):
        second.publish(spark.range(0))


def make_mock_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_checkpoint_dir_and_falls_back_only_in_local_mode():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_folder(cluster_session) == "hdfs:///shared/graphsync"
    assert Path(get_scratch_folder(make_mock_session("local[2]", {}))).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(make_mock_session("yarn", {}))
