"""Transactional Parquet store that commits table data, watermarks and the run log atomically.

A run writes only to new folders. On commit, it writes a state file listing each table's folders
and the job metadata (``marks``, such as watermarks), then appends a small log record that points
to that file. Readers use the latest record, so a failed or interrupted run has no visible effect
on the tables. Files are never overwritten or deleted.

A store supports a single writer process, whose runs are serialized.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paintflow.schemas import SOURCE_SCHEMAS
from paintflow.session import map_concurrently
from paintflow.sources.files import Folder

PARTITION_COLUMN = "partition_no"
# Default modulus for partition numbers, which bounds partition lists regardless of table size.
# It is prime so that key ranges differing only in their leading digits do not collide.
MAX_PARTITIONS = 10_007
# Smaller prime partition counts, for tables with too few rows to fill more partitions.
_PARTITION_COUNTS = (31, 61, 127, 251, 509, 1_021, 2_039, 4_093)
# The log record marks a write as committed, so folders need no ``_SUCCESS`` file.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_writer_locks: dict[str, threading.RLock] = {}
_parse_schema = cache(StructType.fromDDL)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``cluster_by`` is an integer SQL expression over the key that groups rows which tend to change
    together. Its value modulo ``partition_count`` is the partition number. Each partition has its
    own folder, and an update rewrites only the affected partitions.
    """

    name: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = field(default=None, compare=False)
    partition_count: int = field(default=MAX_PARTITIONS, compare=False)

    def partition(self) -> Column:
        cluster_expr = f"bigint(coalesce({self.cluster_by or 0}, 0))"
        return F.expr(
            f"pmod({cluster_expr}, {self.partition_count}) AS {PARTITION_COLUMN}"
        )

    def partitions_of(self, keys: DataFrame) -> list[int]:
        """Return the distinct partition numbers for ``keys``."""
        return [
            partition_no
            for (partition_no,) in keys.select(self.partition()).distinct().collect()
        ]

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` and rebalance by it if the table is clustered.

        A DataFrame that already has the column is assumed to be partitioned by it.
        """
        if self.cluster_by is None or PARTITION_COLUMN in df.columns:
            return df
        return df.select("*", self.partition()).hint("rebalance", PARTITION_COLUMN)


class Snapshot:
    """The tables and job metadata as of a committed run."""

    def __init__(self, spark: SparkSession, data: Folder, tables: dict, marks: dict):
        self.spark, self.data = spark, data
        self.tables = dict(tables)
        self.marks = dict(marks)
        self._scans: dict[tuple, DataFrame] = {}

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def schema(self, table: Table) -> StructType:
        if not self.has(table):
            raise LookupError(
                f"table {table.name} has not been stored in {self.data.path}"
            )
        return _parse_schema(self.tables[table.name]["schema"])

    def layout(self, table: Table) -> Table:
        """Return the table definition with the ``partition_count`` used in this store."""
        partition_count = self.marks.get(
            _partition_count_key(table), table.partition_count
        )
        return replace(table, partition_count=partition_count)

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List the table's folders relative to ``data``, optionally filtered to ``partitions``."""
        folders = self.tables[table.name]["folders"] if self.has(table) else []
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in folders
            if selected is None or partition_of(folder) in selected
        ]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``."""
        return self.scan(self.schema(table), self.folders(table, partitions))

    def scan(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders. They are immutable, so scans are reused to avoid relisting files."""
        schema = _parse_schema(schema) if isinstance(schema, str) else schema
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        if (cache_key := (schema.json(), *folders)) not in self._scans:
            paths = (f"{self.data.path}/{folder}" for folder in folders)
            self._scans[cache_key] = self.spark.read.schema(schema).parquet(*paths)
        return self._scans[cache_key]


class Run(Snapshot):
    """An uncommitted snapshot. Single-table writes return a DataFrame over the written rows."""

    def __init__(self, base: Snapshot, run_id: int):
        super().__init__(base.spark, base.data, base.tables, base.marks)
        self.number, self.entry = run_id, {}

    def report(self, **fields: object) -> None:
        """Set fields on this run's log record."""
        self.entry.update(fields)

    def count_up(self, counter_name: str) -> int:
        """Increment a counter and return its new value."""
        self.marks[counter_name] = self.marks.get(counter_name, 0) + 1
        return self.marks[counter_name]

    def declare(self, table: Table, schema: StructType | str) -> None:
        """Create an empty table, or add missing columns to its schema without rewriting files."""
        target_schema = _parse_schema(schema) if isinstance(schema, str) else schema
        current_schema = self.schema(table) if self.has(table) else StructType()
        if new_columns := [
            column
            for column in target_schema
            if column.name not in current_schema.names
        ]:
            self._point(
                table,
                StructType(current_schema.fields + new_columns),
                self.folders(table),
            )

    def divide(self, table: Table, partition_count: int) -> None:
        """Set the table's partition count. The next write must be a full overwrite."""
        self.marks[_partition_count_key(table)] = partition_count

    def read_declared(self, table: Table, schema: StructType | str) -> DataFrame:
        self.declare(table, schema)
        return self.read(table)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only ``partitions``, which must cover every row of ``df``."""
        replaced_folders = set(self.folders(table, partitions))
        return self.write(
            table, df, [f for f in self.folders(table) if f not in replaced_folders]
        )

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, table_dfs[table]), table_dfs
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self.write(table, df, self.folders(table))

    def update(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the partitions containing ``keys`` by applying ``transform`` to their rows.

        ``keys`` must cover every row that ``transform`` inserts, updates or deletes.
        """
        partitions = (
            self.layout(table).partitions_of(keys) if self.folders(table) else None
        )
        existing_df = self.read(table, partitions)
        return (
            existing_df
            if partitions == []
            else self.replace(table, transform(existing_df), partitions)
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        before: Sequence[str],
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` and set the table's folders to ``before``, the new folders, then ``after``."""
        new_folders = self.save(table, df)
        schema = StructType(
            [column for column in df.schema if column.name != PARTITION_COLUMN]
        )
        self._point(table, schema, [*before, *new_folders, *after])
        return self.scan(self.schema(table), new_folders)

    def save(self, table: Table, df: DataFrame) -> list[str]:
        """Stage ``df`` in new folders and return them without adding them to the table."""
        folder = f"{table.name}/{self.new_name()}"
        path = f"{self.data.path}/{folder}"
        if table.cluster_by is None:
            df.drop(PARTITION_COLUMN).write.options(
                **_NO_SUCCESS_MARKER_OPTIONS
            ).parquet(path)
            return [folder]
        partitioned_df = self.layout(table).arranged(df)
        partitioned_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        return [
            f"{folder}/{name}"
            for name in self.data.children(folder)
            if name.startswith(PARTITION_COLUMN)
        ]

    def new_name(self) -> str:
        """Generate a name that is unique even if an interrupted run used the same run ID."""
        return f"run-{self.number}-{uuid4().hex[:12]}"

    def _point(self, table: Table, schema: StructType, folders: list[str]) -> None:
        self.tables[table.name] = {
            "schema": schema.toNullable().toDDL(),
            "folders": folders,
        }


class Store:
    """The tables, job metadata and run log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._data = Folder(spark, f"{self.root}/tables")
        self._log = Folder(spark, f"{self.root}/runs")
        self._states = Folder(spark, f"{self.root}/states")
        self._turn = _writer_locks.setdefault(self.root, threading.RLock())
        self._last_id = 0

    def latest(self) -> Snapshot:
        return self._snapshot(self._row(self._find_last_id()))

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    def log(self) -> DataFrame:
        """Return the run log, one row per run, with the ``refresh_log`` schema."""
        return self._read_rows([self._log.path] if self._find_last_id() else [])

    def last_runs(self, job_name: str, limit: int) -> DataFrame:
        """Return a job's latest log records, following ``previous_id`` to skip other jobs."""
        paths = []
        run_id = self._row(self._find_last_id())["last_ids"].get(job_name)
        while run_id and len(paths) < limit:
            paths.append(f"{self._log.path}/{_run_record_filename(run_id)}")
            run_id = self._row(run_id)["previous_id"]
        return self._read_rows(paths)

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Run a block as a logged transaction. If it raises, commit only a ``failed`` log record.

        Raises ``FileExistsError`` if a concurrent writer has appended to the log in the meantime.
        """
        with self._turn:
            last_record = self._row(self._find_last_id())
            base = self._snapshot(last_record)
            run = Run(base, last_record["id"] + 1)
            run.report(job_name=job_name, started_at=datetime.now(UTC).isoformat())
            run.report(status="success", candidate_count=0, upserted_count=0)
            try:
                yield run
                state_file = last_record["state"]
                if (run.tables, run.marks) != (base.tables, base.marks):
                    state_file, content = f"{run.new_name()}.json", json.dumps(
                        [run.tables, run.marks]
                    )
                    self._states.create_file(state_file, content.encode())
                self._add_row(last_record, run.entry, state_file)
            except Exception as error:
                run.report(status="failed", message=f"{type(error).__name__}: {error}")
                run.report(
                    upserted_count=0, watermark_after=run.entry.get("watermark_before")
                )
                last_record = self._row(self._find_last_id())
                self._add_row(last_record, run.entry, last_record["state"])
                raise

    def _add_row(self, last_record: dict, entry: dict, state_file: str | None) -> None:
        job_name = entry["job_name"]
        run_id = last_record["id"] + 1
        record = {
            **entry,
            "id": run_id,
            "finished_at": datetime.now(UTC).isoformat(),
            "previous_id": last_record["last_ids"].get(job_name),
            "last_ids": {**last_record["last_ids"], job_name: run_id},
            "state": state_file,
        }
        self._log.create_text(_run_record_filename(run_id), json.dumps(record))

    def _row(self, run_id: int) -> dict:
        if not run_id:
            return {"id": 0, "last_ids": {}, "state": None}
        return json.loads(self._log.read_text(_run_record_filename(run_id)))

    def _snapshot(self, record: dict) -> Snapshot:
        state = (
            json.loads(self._states.read_text(record["state"]))
            if record["state"]
            else ({}, {})
        )
        return Snapshot(self.spark, self._data, *state)

    def _read_rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS["refresh_log"]).json(paths)

    def _find_last_id(self) -> int:
        """Find the latest run ID by exponential search. IDs are contiguous, so no listing is needed."""
        last_id, step = self._last_id, 1
        while step:
            if self._log.exists(_run_record_filename(last_id + step)):
                last_id, step = last_id + step, step * 2
            else:
                step //= 2
        self._last_id = last_id
        return last_id


def partition_of(folder: str) -> int:
    """Parse the partition number from a folder path. Unclustered tables have only partition 0."""
    return int(folder.partition(f"/{PARTITION_COLUMN}=")[2] or 0)


def choose_partition_count(min_count: float) -> int:
    """Round ``min_count`` up to a partition count for ``Run.divide``, capped at ``MAX_PARTITIONS``.

    Successive counts roughly double, so a growing table rarely needs repartitioning.
    """
    return next(
        (count for count in _PARTITION_COUNTS if count >= min_count), MAX_PARTITIONS
    )


def _partition_count_key(table: Table) -> str:
    return f"{table.name}.partition_count"


def _run_record_filename(run_id: int) -> str:
    return f"{run_id:012d}.json"
