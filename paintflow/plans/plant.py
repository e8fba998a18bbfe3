"""Source tables in a data directory and the derived tables shared by plans."""

from datetime import datetime
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.device_configs import filter_by_kind
from paintflow.jobs.landing import import_tables
from paintflow.operators import defects, devices, dimensions, facts, frames, marts
from paintflow.operators.registry import match_projects, summarize_passes
from paintflow.rules import PLANT_ZONE
from paintflow.sources.scratch import scratch_folder
from paintflow.sources.store import Store, Table
from paintflow.sources.tables import folder_source


def plant_time(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a timezone-aware datetime in the plant's time zone."""
    return datetime(year, month, day, hour, tzinfo=ZoneInfo(PLANT_ZONE))


# Defaults for time-dependent plans: the as-of timestamp and the start of its month.
AS_OF = plant_time(2026, 5, 31, 12)
MONTH_START = plant_time(2026, 5, 1)
# Timestamp of the stored position snapshot. The feed continues from this point.
FEED_START = plant_time(2026, 5, 6, 12)


class PlantTables:
    """Source and derived tables as lazy DataFrames, each reading only the sources it needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.source = folder_source(spark, data_dir)

    def trial_store(self, seed_sources: dict[Table, str] | None = None) -> Store:
        """Create a scratch store, optionally seeding tables from the named sources."""
        store = Store(self.spark, scratch_folder(self.spark))
        if seed_sources:
            import_tables(
                store,
                {table: self.source(name) for table, name in seed_sources.items()},
            )
        return store

    def files(self, *kinds: str) -> DataFrame:
        return filter_by_kind(self.source("config_files"), *kinds)

    @cached_property
    def passes(self) -> DataFrame:
        return self.source("station_passes")

    @cached_property
    def inspections(self) -> DataFrame:
        return self.source("inspections")

    @cached_property
    def details(self) -> DataFrame:
        return self.source("defect_details")

    @cached_property
    def positions(self) -> DataFrame:
        return self.source("rb_positions")

    @cached_property
    def orders(self) -> DataFrame:
        return self.source("project_orders")

    @cached_property
    def areas(self) -> DataFrame:
        return self.source("process_areas")

    @cached_property
    def codes(self) -> DataFrame:
        return self.source("code_dictionary")

    @cached_property
    def active_devices(self) -> DataFrame:
        return devices.get_configured_devices(
            devices.read_entries(self.files("active"))
        )

    @cached_property
    def routes(self) -> DataFrame:
        return frames.build_tag_routes(self.active_devices, self.positions)

    @cached_property
    def events(self) -> DataFrame:
        return frames.decode_frames(self.source("tag_frames"), self.routes)

    @cached_property
    def body_events(self) -> DataFrame:
        return frames.body_events(self.events)

    @cached_property
    def bodies(self) -> DataFrame:
        """The body registry without project numbers."""
        return summarize_passes(self.passes)

    @cached_property
    def registry(self) -> DataFrame:
        return match_projects(self.bodies, self.orders)

    @cached_property
    def headers(self) -> DataFrame:
        """The defect summary without model names or defect counts."""
        return defects.select_inspection_headers(self.inspections)

    @cached_property
    def named_headers(self) -> DataFrame:
        return defects.with_model_names(self.headers, self.source("model_map"))

    @cached_property
    def counted_headers(self) -> DataFrame:
        return defects.with_defect_counts(self.headers, self.details)

    @cached_property
    def counted_inspections(self) -> DataFrame:
        """Source inspections with defect counts. Timestamps remain in plant local time."""
        return defects.with_defect_counts(self.inspections, self.details)

    @cached_property
    def summary(self) -> DataFrame:
        model_map = self.source("model_map")
        return defects.summarize_inspections(self.inspections, self.details, model_map)

    @cached_property
    def carriers(self) -> DataFrame:
        return facts.carrier_positions(self.positions, self.orders)

    @cached_property
    def vehicle_positions(self) -> DataFrame:
        return facts.vehicle_positions(self.carriers)

    @cached_property
    def abnormal(self) -> DataFrame:
        return facts.abnormal_positions(self.carriers)

    @cached_property
    def located_vehicles(self) -> DataFrame:
        """All vehicles in the profile dimension, with only its ``current_`` columns."""
        vehicle_ids = dimensions.get_known_vehicle_ids(
            self.vehicle_positions, self.headers, self.bodies
        )
        return dimensions.with_current_position(vehicle_ids, self.vehicle_positions)

    @cached_property
    def quality_mart(self) -> DataFrame:
        positions = self.vehicle_positions
        return marts.build_vehicle_quality(
            self.registry, self.summary, positions, self.codes
        )

    @cached_property
    def abnormal_mart(self) -> DataFrame:
        return marts.abnormal_vehicles(self.abnormal, self.areas, self.codes)

    @cached_property
    def overview_mart(self) -> DataFrame:
        return marts.position_overview(self.carriers, self.areas, self.codes)
