"""Tests for output tables, scratch storage and the CLI."""

import glob
import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from paddock import catalog, cli
from paddock.plans.placement import run_copartition
from paddock.session import run_concurrently
from paddock.sources.outputs import BatchLog, KeyedTable
from paddock.sources.scratch import materialize, scratch_path, scratch_scope
from tests.models.feeding import group_by
from tests.support import (
    Tables,
    assert_same_rows,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)


def test_batch_log_append_is_idempotent_and_readable_as_plain_parquet(spark, places):
    log = BatchLog(spark, places.output, "id bigint")
    assert log.read().isEmpty()
    log.append(spark.range(2), 0)
    log.append(spark.range(5), 0)
    with pytest.raises(Exception, match="broken"):
        log.append(spark.range(8).filter("id < 7 OR raise_error('broken') IS NULL"), 1)
    assert sorted(to_tuples(spark.read.parquet(places.output))) == [(0, 0), (1, 0)]


def test_keyed_table_reads_are_consistent_across_compactions(
    spark, places, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 2)
    table = KeyedTable(
        spark, places.output, "k int, v int", ["k"], live="v IS NOT NULL"
    )
    expected_states = [{}]
    for batch_id, upserts in enumerate(
        [{1: 1, 2: 2}, {1: None, 3: 3}, {2: 5}, {1: 7}, {3: None}]
    ):
        table.upsert(
            spark.createDataFrame(list(upserts.items()), "k int, v int"), batch_id
        )
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | upserts).items() if v}
        )
    assert table.snapshots.batches() == [1, 3]
    assert [
        dict(to_tuples(table.read(before=batch_id))) for batch_id in range(6)
    ] == expected_states
    assert to_tuples(table.read(matching=spark.sql("SELECT 2 AS k"))) == [(2, 5)]


def test_small_batches_are_merged_without_rewriting_a_large_table(
    spark, places, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 2)
    table = KeyedTable(
        spark, places.output, "k bigint, v bigint", ["k"], live="v IS NOT NULL"
    )
    initial_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS k", "IF(id < 4, 9, xxhash64(id)) AS v"
    )
    table.upsert(initial_df, 0)
    expected_states = [dict.fromkeys(range(4), 9)]
    for batch_id, (k, v) in enumerate(
        [(0, 1), (1, None), (2, 5), (2, 6), (3, None), (1, 7)], start=1
    ):
        table.upsert(
            spark.sql("SELECT bigint(?) AS k, bigint(?) AS v", [k, v]), batch_id
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | {k: v}).items()
                if value
            }
        )
    assert (table.snapshots.batches(), table.merges.batches()) == ([1], [3, 5])
    assert [
        dict(to_tuples(table.read(before=batch_id, where="k < 4")))
        for batch_id in range(1, 8)
    ] == expected_states
    assert to_tuples(
        table.read(matching=spark.sql("SELECT explode(array(2, 3)) AS k"))
    ) == [(2, 6)]

    table.upsert(
        spark.range(4, 80_000, numPartitions=2).selectExpr(
            "id AS k", "xxhash64(id, 1) AS v"
        ),
        7,
    )
    assert (
        table.snapshots.batches() == [1, 7]
        and dict(to_tuples(table.read(where="k < 4"))) == expected_states[-1]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in file


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def materialize_and_list_files():
        return [
            urlparse(file).path for file in materialize(spark.range(3)).inputFiles()
        ]

    existing_files = materialize_and_list_files()
    scoped_files = []
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: scoped_files.extend(materialize_and_list_files())
        )
        assert scoped_files and all(map(os.path.exists, scoped_files))
    assert not any(map(os.path.exists, scoped_files))
    assert all(map(os.path.exists, existing_files + materialize_and_list_files()))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_copartitioned_files_preserve_rows_and_per_zoo_order(
    spark, odd_dir, places, slice_rows
):
    slice_rows(20)
    output = run_copartition(
        spark,
        f"{odd_dir}/food_parcels.parquet",
        f"{odd_dir}/animal_log.parquet",
        places.output,
    )
    rows_per_file = [
        to_tuples(pq.ParquetFile(file).read())
        for file in glob.glob(f"{output.path('parcels')}/*/*.parquet")
    ]
    for rows in rows_per_file:
        assert all(
            zoo_rows == sorted(zoo_rows)
            for zoo_rows in group_by(rows, lambda row: row[2]).values()
        )
    expected = [
        tuple(vars(row).values())
        for row in Tables(odd_dir).log("food_parcels")
        if row.zoo_id is not None
    ]
    assert_same_rows(sum(rows_per_file, []), expected)


def test_every_job_has_a_command():
    help_text = cli.build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in catalog.discover_jobs())


def test_cli_runs_jobs_and_queries(spark, places, odd_dir, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    write_stream_input(places.animals, "animal_log", [upsert(1, 1, 1), upsert(2, 2, 5)])
    write_stream_input(places.parcels, "food_parcels", [parcel(3, 4)])
    path_args = [
        "--parcels",
        places.parcels,
        "--animals",
        places.animals,
        "--output",
        places.output,
    ]
    cli.main(["feeding", *path_args, "--policy", "first_fit", "--strict"])
    assert to_tuples(
        spark.read.parquet(f"{places.output}/version=1/status").select("key.animal_id")
    ) == [(2,)]

    cli.main(
        [
            "query",
            "--name",
            "partition_balance",
            "--data-dir",
            odd_dir,
            "--output",
            places.state,
        ]
    )
    assert spark.read.parquet(places.state).count() == 59
