from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paintflow.operators.merge import upsert
from paintflow.session import map_concurrently
from paintflow.sources.files import Folder
from paintflow.sources.scratch import scratch_folder
from paintflow.sources.store import MAX_PARTITIONS, Store, Table
from tests.builders import make_df, collect_run_log, collect_rows, collect_values

UNCLUSTERED_TABLE = Table("plain", ("id",))
CLUSTERED_TABLE = Table("clustered", ("id",), "id DIV 10")


def test_failed_run_leaves_tables_and_marks_unchanged(spark, store):
    with store.run("job") as run:
        run.replace(UNCLUSTERED_TABLE, spark.range(2))
        run.marks["mark"] = 1
    with pytest.raises(OSError), store.run("job") as run:
        run.append(UNCLUSTERED_TABLE, spark.range(5, 7))
        run.marks["mark"] = 2
        assert collect_values(store.read(UNCLUSTERED_TABLE), "id") == [0, 1]
        raise OSError("lost the source")
    reopened_store = Store(spark, store.root)
    assert collect_values(reopened_store.read(UNCLUSTERED_TABLE), "id") == [0, 1]
    assert reopened_store.latest().marks == {"mark": 1}
    assert collect_run_log(reopened_store, "job", "status", "message") == [
        ("success", None),
        ("failed", "OSError: lost the source"),
    ]


def test_update_rewrites_only_affected_partitions(spark, store):
    with store.run("job") as run:
        run.replace(CLUSTERED_TABLE, spark.range(30).withColumn("text", F.lit("old")))
    changes_df = make_df(spark, "id bigint, text string", [(15, "new"), (45, "new")])
    before_df = store.read(CLUSTERED_TABLE)
    with store.run("job") as run:
        run.update(
            CLUSTERED_TABLE,
            changes_df,
            lambda existing_df: upsert(existing_df, changes_df, ["id"]),
        )
    after_df = store.read(CLUSTERED_TABLE)
    assert collect_rows(after_df) == [
        (n, "new" if n in (15, 45) else "old") for n in [*range(30), 45]
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert before_df.count() == 30


def test_run_reuses_file_listing_until_table_changes(spark, store):
    with store.run("job") as run:
        written_df = run.replace(CLUSTERED_TABLE, spark.range(30))
        assert run.read(CLUSTERED_TABLE) is written_df
        run.replace(CLUSTERED_TABLE, spark.range(12, 14), [1])
        assert collect_values(run.read(CLUSTERED_TABLE), "id") == [
            *range(10),
            12,
            13,
            *range(20, 30),
        ]
    assert written_df.count() == 30


def test_update_handles_null_cluster_key(spark, store):
    df = make_df(spark, "id bigint, text string", [(None, "old")])
    with store.run("job") as run:
        run.replace(CLUSTERED_TABLE, df)
        run.update(
            CLUSTERED_TABLE,
            df,
            lambda existing_df: existing_df.withColumn("text", F.lit("new")),
        )
    assert collect_rows(store.read(CLUSTERED_TABLE)) == [(None, "new")]


def test_partition_numbers_wrap_around(spark, store):
    ids = [-15, 5, 5 + 10 * MAX_PARTITIONS]
    with store.run("job") as run:
        run.replace(CLUSTERED_TABLE, make_df(spark, "id bigint", [(n,) for n in ids]))
    assert collect_values(run.read(CLUSTERED_TABLE, [0]), "id") == ids[1:]
    assert (
        collect_values(run.read(CLUSTERED_TABLE, [MAX_PARTITIONS - 1]), "id") == ids[:1]
    )


def test_concurrent_runs_in_one_process_are_serialized(spark, store):
    def increment_counter(_):
        with Store(spark, store.root).run("job") as run:
            return run.count_up("runs")

    assert sorted(map_concurrently(spark, increment_counter, range(8))) == list(
        range(1, 9)
    )


def test_run_fails_if_concurrent_writer_commits_first(spark, store):
    with pytest.raises(FileExistsError), store.run("job") as run, store.run(
        "rival"
    ) as concurrent_run:
        run.marks["own"], concurrent_run.marks["rival"] = 1, 2
    assert store.latest().marks == {"rival": 2}
    assert collect_rows(store.log(), "id", "job_name", "status") == [
        (1, "rival", "success"),
        (2, "job", "failed"),
    ]


def test_reopened_store_finds_latest_run(spark, store):
    for expected in range(1, 20):
        with store.run("job") as run:
            run.count_up("runs")
        assert Store(spark, store.root).latest().marks["runs"] == expected


def test_empty_store_has_no_tables_and_empty_log(store):
    assert store.log().isEmpty() and store.last_runs("job", 5).isEmpty()
    with pytest.raises(LookupError, match="plain"):
        store.read(UNCLUSTERED_TABLE)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark)
    second = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert (
        Path(first).parent
        == Path(second).parent
        == Path(Folder(spark, checkpoint_dir).path)
    )
