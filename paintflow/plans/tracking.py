"""Plans for the PLC feed and the conveyor position table it updates."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs import master_data
from paintflow.jobs.rejects import audit_frames
from paintflow.jobs.tables import CODE_DICTIONARY, POSITIONS
from paintflow.operators import frames, positions
from paintflow.operators.dictionaries import VEHICLE_CODE_FIELDS
from paintflow.operators.merge import flag_new_ids, union_all
from paintflow.plans.plant import AS_OF, MONTH_START, PlantTables
from paintflow.schemas import POSITION_COLUMNS
from paintflow.sources.scratch import scratch_folder
from paintflow.sources.tables import stream_table
from paintflow.streaming.tracking import archive_events, read_archive, track_positions

EXAMPLE_LOOKUPS = {
    "tag": ".Q000000_AP01.Rd.BodyRec",
    "rb_index": "AP02",
    "plc": "Q000000",
    "carrier": "00",
}


def track_position_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the position table and return the final state of each position."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store(
        {POSITIONS: "rb_positions", CODE_DICTIONARY: "code_dictionary"}
    )
    frame_stream = stream_table(spark, data_dir, "tag_frames")
    track_positions(frame_stream, store, plant.files("active")).awaitTermination()
    return store.read(POSITIONS).select(*POSITION_COLUMNS)


def archive_tag_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's data change events into an archive and return its contents."""
    archive_dir = scratch_folder(spark)
    archive_events(
        stream_table(spark, data_dir, "tag_frames"), archive_dir
    ).awaitTermination()
    return read_archive(spark, archive_dir)


def decode_tag_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed's accepted frames into body and carrier events per position."""
    return PlantTables(spark, data_dir).events


def frame_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected frames and count frames by plant-local date and outcome."""
    plant = PlantTables(spark, data_dir)
    return audit_frames(plant.trial_store(), plant.source("tag_frames"), plant.routes)


def silent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions whose stored body goes stale for lack of feed updates, with the reason."""
    plant = PlantTables(spark, data_dir)
    classified_df = frames.classify_frames(plant.source("tag_frames"), plant.routes)
    return frames.silent_positions(
        plant.positions, plant.active_devices, plant.routes, classified_df
    )


def approx_chattering_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's noisiest tags. Counts are exact, as counting costs far less than parsing."""
    noisy_tags = frames.find_noisy_tags(
        PlantTables(spark, data_dir).source("tag_frames")
    )
    return noisy_tags.withColumnRenamed("frame_count", "approx_frames")


def discover_vehicle_codes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the body, colour and platform codes after inserting those seen only in the feed."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store({CODE_DICTIONARY: "code_dictionary"})
    master_data.discover_codes(store, plant.body_events, now)
    return (
        flag_new_ids(store.read(CODE_DICTIONARY), plant.codes)
        .filter(F.col("kind").isin(*VEHICLE_CODE_FIELDS))
        .select("kind", "code", "code_name", "is_defined", "first_seen", "is_new")
    )


def init_positions_from_config(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert a position for each active device that lacks one and return the position table."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store({POSITIONS: "rb_positions"})
    master_data.seed_positions(store, plant.files("active"), now, clear_first=False)
    return flag_new_ids(store.read(POSITIONS), plant.positions)


def clear_positions(
    spark: SparkSession, data_dir: str, stale_before: datetime = MONTH_START
) -> DataFrame:
    """Clear vehicles last reported before ``stale_before`` and return the position table."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store({POSITIONS: "rb_positions"})
    stale_tags = positions.find_stale_tags(plant.positions, stale_before)
    master_data.clear_positions(store, stale_tags)
    cleared_tags = stale_tags.withColumn("was_cleared", F.lit(True))
    flagged_df = store.read(POSITIONS).join(cleared_tags, "tag", "left")
    return flagged_df.fillna(False, "was_cleared").select(
        *POSITION_COLUMNS, "was_cleared"
    )


def lookup_positions(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, str] = EXAMPLE_LOOKUPS
) -> DataFrame:
    """Look up positions by tag, index, PLC and carrier, labelling each row with its lookup kind."""
    positions_df = PlantTables(spark, data_dir).positions
    return union_all(
        positions.find_positions(positions_df, kind, value).select(
            F.lit(kind).alias("lookup_kind"), "*"
        )
        for kind, value in lookups.items()
    )


def occupied_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that have vehicle data, ranked by most recent update."""
    return positions.get_occupied_positions(PlantTables(spark, data_dir).positions)


def empty_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that have no vehicle data."""
    return positions.get_empty_positions(PlantTables(spark, data_dir).positions)


def occupancy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, occupied and empty positions per PLC and for the whole plant."""
    return positions.summarize_occupancy(PlantTables(spark, data_dir).positions)
