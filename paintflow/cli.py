"""Run the jobs, the services and the named queries from a command line."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs import (
    defects,
    device_configs,
    master_data,
    passes,
    release,
    warehouse,
)
from paintflow.jobs.cycle import run_cycle
from paintflow.jobs.defects import DefectSettings
from paintflow.jobs.landing import land_database_table
from paintflow.jobs.tables import FILE_VERDICTS
from paintflow.operators import devices
from paintflow.operators.monitoring import compute_job_health
from paintflow.operators.retention import RETENTION_MODES, Retention
from paintflow.plans.index import PLANS
from paintflow.session import build_session
from paintflow.sources.documents import (
    read_documents,
    read_json_files,
    write_json_files,
)
from paintflow.sources.jdbc import DatabaseTable, database_source
from paintflow.sources.mapped import FileTable, MappedTable
from paintflow.sources.scratch import scratch_folder
from paintflow.sources.store import Store
from paintflow.sources.tables import Source, folder_source, stream_table
from paintflow.streaming.defects import maintain_summary
from paintflow.streaming.passes import maintain_throughput, maintain_registry
from paintflow.streaming.plant import Deployment
from paintflow.streaming.tracking import (
    archive_events,
    run_tracking_job,
    track_positions,
)

_FILE_JOBS = {
    "convert": device_configs.convert_files,
    "backfill": device_configs.backfill_active,
}
_MERGE_JOBS = {
    "replace": partial(device_configs.merge_files, merge=devices.merge_by_replacing),
    "concat": partial(device_configs.merge_files, merge=devices.merge_by_concatenating),
    "new-plcs": partial(device_configs.extend_active, append=devices.append_new_plcs),
    "new-devices": partial(
        device_configs.extend_active, append=devices.append_new_devices
    ),
}
_SERVICES = ("tracking", "positions", "archive", "registry", "throughput", "summary")


class Commands:
    """One method per command. A method returns a table to show, or an exit code, or nothing."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args
        self.store = Store(spark, args.store) if "store" in args else None

    @cached_property
    def mapped(self) -> dict[str, list[MappedTable]]:
        """The parts of each source table that is in a database, or in files of its own layout."""
        listed = (
            json.loads(self.args.databases.read_text()) if self.args.databases else {}
        )
        lists = {
            name: one if isinstance(one, list) else [one]
            for name, one in listed.items()
        }
        return {
            name: [
                (FileTable if "path" in part else DatabaseTable)(**part)
                for part in parts
            ]
            for name, parts in lists.items()
        }

    @cached_property
    def outside(self) -> Source:
        """Tables come from a database if one is named for them, and else from files."""
        files = folder_source(self.spark, self.args.data, self.args.format)
        return database_source(self.spark, self.mapped, files)

    @cached_property
    def source(self) -> Source:
        """Master data comes from the tracking store or the job's own, if they keep it."""
        own = master_data.source_from_store(self.store, self.outside)
        if not self.args.tracking_store:
            return own
        tracked = Store(self.spark, self.args.tracking_store).latest()
        return master_data.source_from_snapshot(tracked, own)

    def query(self) -> DataFrame | None:
        """Run a named query over a folder of source tables."""
        result = PLANS[self.args.name](self.spark, self.args.data)
        return result.write.parquet(self.args.output) if self.args.output else result

    def cycle(self) -> int:
        """Run the pass job, the defect job and the warehouse refresh."""
        settings = self._defect_settings()
        args = self.args
        outcomes = run_cycle(self.store, self.source, args.now, settings, args.database)
        return 0 if outcomes[-1].status == "success" else 1

    def plant(self) -> int:
        """Let tracking catch up with the feed, and run a cycle on the tracked positions."""
        args = self.args
        settings = self._defect_settings()
        inputs = self.outside, args.database, settings, lambda: args.now
        frames = stream_table(self.spark, args.data, "tag_frames", args.format)
        outcomes = Deployment(self.spark, args.store, *inputs).run(frames)
        return 0 if outcomes[-1].status == "success" else 1

    def passes(self) -> None:
        """Land new station passes, and update the registry and the enriched fact."""
        inputs = self.source("station_passes"), self.source("project_orders")
        print(
            passes.run_pass_job(
                self.store, *inputs, self.args.now, self.args.full_reload
            )
        )

    def registry(self) -> None:
        """Update or rebuild the body registry from the landed passes."""
        if self.args.upgrade:
            passes.migrate_registry_schema(self.store)
        orders = self.source("project_orders")
        passes.refresh_registry(
            self.store, None, orders, self.args.now, self.args.method
        )

    def defects(self) -> DataFrame:
        """Initialise, refresh or report on the defect summary."""
        settings = self._defect_settings()
        args = self.args
        return defects.run_defect_job(
            self.store, self.source, args.mode, args.now, settings
        )

    def warehouse(self) -> DataFrame:
        """Refresh the facts, dimensions and marts."""
        args = self.args
        warehouse.refresh_warehouse(
            self.store, self.source, args.now, database=args.database
        )
        return warehouse.table_totals(self.store.latest())

    def land(self) -> None:
        """Land a table of a SQL database."""
        source = DatabaseTable(self.args.url, self.args.table, self.args.id_column)
        land_database_table(self.store, source, self.args.name, self.args.full_reload)

    def sources(self) -> None:
        """Land source tables that have their own column names and layout."""
        master_data.land_sources(self.store, self.mapped)

    def load(self) -> None:
        """Load JSON files into the positions, the dictionaries or the model map."""
        files = read_json_files(self.spark, self.args.files, self.args.target)
        if self.args.target == "positions":
            master_data.seed_positions(
                self.store, files, self.args.now, self.args.clear_first
            )
        elif self.args.target == "dictionaries":
            master_data.load_dictionaries(self.store, files, self.args.now)
        else:
            master_data.load_model_map(self.store, files)

    def clear(self) -> None:
        """Clear the vehicle data of positions, keeping their carriers."""
        tags = self.spark.createDataFrame(
            [(tag,) for tag in self.args.tags], "tag string"
        )
        master_data.clear_positions(self.store, tags)

    def devices(self) -> None:
        """Convert, merge or extend device configuration files."""
        if self.args.job in _MERGE_JOBS:
            _MERGE_JOBS[self.args.job](self._device_files(), self.args.output)
            return
        results = f"{scratch_folder(self.spark)}/documents"
        _FILE_JOBS[self.args.job](self._device_files(), results)
        write_json_files(read_documents(self.spark, results), self.args.output)

    def validate(self) -> int:
        """Check device files before a release. The exit code is 1 if any device is invalid."""
        faults = device_configs.validate_files(self.store, self._device_files())
        self.store.read(FILE_VERDICTS).orderBy("invalid_count", ascending=False).show()
        return 0 if faults.filter("NOT is_valid").isEmpty() else 1

    def release(self) -> None:
        """Convert and merge draft device files, and append them to the active configuration."""
        release.release_configuration(
            self._device_files(), self.args.output, self.args.header
        )

    def stream(self) -> None:
        """Run a streaming service."""
        store = self.store
        source = self.source
        every = self.args.every
        feed = partial(
            stream_table, self.spark, self.args.data, file_format=self.args.format
        )
        match self.args.service:
            case "tracking":
                inputs = source("config_files"), partial(source, "project_orders")
                database = self.args.database
                query = run_tracking_job(
                    feed("tag_frames"), store, *inputs, database, every
                )
            case "positions":
                active = device_configs.filter_by_kind(source("config_files"), "active")
                query = track_positions(feed("tag_frames"), store, active, every)
            case "archive":
                query = archive_events(
                    feed("tag_frames"), f"{store.root}/archive", every
                )
            case "registry":
                orders = partial(source, "project_orders")
                query = maintain_registry(feed("station_passes"), store, orders, every)
            case "throughput":
                query = maintain_throughput(feed("station_passes"), store, every)
            case _:
                streams = feed("inspections"), feed("defect_details")
                query = maintain_summary(
                    *streams, store, partial(source, "model_map"), every
                )
        query.awaitTermination()

    def health(self) -> DataFrame:
        """Report on the jobs from the store's log."""
        return compute_job_health(self.store.log())

    def _device_files(self) -> DataFrame:
        drafts = read_json_files(self.spark, self.args.drafts, "draft")
        if self.args.active_parts:
            parts = device_configs.read_configuration(
                self.spark, self.args.active_parts, file_id=0
            )
            return parts.unionByName(drafts, allowMissingColumns=True)
        if not self.args.active:
            return drafts
        active = read_json_files(self.spark, self.args.active, "active")
        return active.unionByName(
            drafts.withColumn("file_id", drafts.file_id + active.count())
        )

    def _defect_settings(self) -> DefectSettings:
        args = self.args
        retention = Retention(args.retention, args.max_rows, args.max_months)
        batching = args.batch_size, args.replay_window, args.bootstrap
        return DefectSettings(
            *batching, retention, tuple(args.models), args.source_models
        )


def build_parser() -> ArgumentParser:
    data, store, summary, files = (ArgumentParser(add_help=False) for _ in range(4))
    data.add_argument("--data", required=True, help="folder of the source tables")
    data.add_argument("--format", choices=("parquet", "json"), default="parquet")
    data.add_argument(
        "--databases", type=Path, help="JSON file of the sources that are databases"
    )
    data.add_argument(
        "--tracking-store", help="store of a tracking service to take positions from"
    )
    store.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    store.add_argument("--now", type=datetime.fromisoformat, default=datetime.now(UTC))
    summary.add_argument("--batch-size", type=int)
    summary.add_argument(
        "--replay-window", type=int, default=DefectSettings.replay_window
    )
    summary.add_argument(
        "--bootstrap", choices=defects.BOOTSTRAP_MODES, default="from_summary"
    )
    summary.add_argument("--retention", choices=RETENTION_MODES, default=Retention.mode)
    summary.add_argument("--max-rows", type=int, default=Retention.max_rows)
    summary.add_argument("--max-months", type=int, default=Retention.max_months)
    summary.add_argument(
        "--models", action="append", default=[], help="JSON file of model names"
    )
    summary.add_argument(
        "--source-models", action="store_true", help="load those of the source"
    )
    files.add_argument("--drafts", nargs="+", required=True)
    active = files.add_mutually_exclusive_group()
    active.add_argument("--active", nargs="+")
    active.add_argument(
        "--active-parts", help="folder that a merge or a release has written"
    )

    parser = ArgumentParser(prog="paintflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(method: Callable, *shared: ArgumentParser) -> Callable:
        added = commands.add_parser(
            method.__name__, parents=shared, help=method.__doc__
        )
        added.set_defaults(command=method)
        return added.add_argument

    add = command(Commands.query)
    add("name", choices=PLANS)
    add("--data", required=True, help="folder of the source tables")
    add(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )
    command(Commands.cycle, data, store, summary)("--database")
    command(Commands.plant, data, store, summary)("--database", default="paint_shop")
    command(Commands.passes, data, store)("--full-reload", action="store_true")
    add = command(Commands.registry, data, store)
    add("--method", choices=passes.REGISTRY_METHODS, default="merge")
    add(
        "--upgrade",
        action="store_true",
        help="first add the columns that an old layout lacks",
    )
    command(Commands.defects, data, store, summary)("mode", choices=defects.JOB_MODES)
    command(Commands.warehouse, data, store)("--database")
    add = command(Commands.land, store)
    add("url", help="JDBC address")
    add("table", help="table in the database")
    add("name", help="name of the landing table")
    add("--id-column")
    add("--full-reload", action="store_true")
    command(Commands.sources, store)(
        "databases", type=Path, help="JSON file of the mappings"
    )
    add = command(Commands.load, store)
    add("target", choices=("positions", "dictionaries", "models"))
    add("files", nargs="+")
    add("--clear-first", action="store_true")
    command(Commands.clear, store)("tags", nargs="+")
    add = command(Commands.devices, files)
    add("job", choices=[*_FILE_JOBS, *_MERGE_JOBS])
    add("--output", required=True, help="new folder for the documents")
    command(Commands.validate, files, store)
    add = command(Commands.release, files)
    add(
        "--header",
        type=json.loads,
        default={},
        help="JSON object to head the merged drafts",
    )
    add(
        "--output",
        required=True,
        help="new folder for both configurations and the backup",
    )
    add = command(Commands.stream, data, store)
    add(
        "--database", default="paint_shop", help="where tracking publishes its overview"
    )
    add("service", choices=_SERVICES)
    add(
        "--every",
        help="such as '30 seconds'; without it, the service stops when caught up",
    )
    command(Commands.health, store)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    result = args.command(Commands(spark, args))
    if isinstance(result, DataFrame):
        result.show(truncate=False)
        return 0
    return result or 0
