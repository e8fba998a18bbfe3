"""Jobs that maintain the stored positions, dictionaries and model map."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.jobs.copies import mark_replaced
from paintflow.jobs.device_configs import load_entries
from paintflow.jobs.handover import propagate_changes, propagate_changed_keys
from paintflow.jobs.overview import (
    positions_with_changed_areas,
    positions_with_renamed_codes,
)
from paintflow.jobs.position_layout import (
    set_position_partitioning,
    repartition_positions_if_needed,
)
from paintflow.jobs.rejects import warn_about_rows
from paintflow.jobs.tables import (
    CODE_DICTIONARY,
    INSPECTIONS,
    MODEL_MAP,
    POSITIONS,
    PROCESS_AREAS,
    SKIPPED_ENTRIES,
    SKIPPED_MODELS,
)
from paintflow.operators.devices import (
    DEVICE_ORDER,
    get_configured_devices,
    declared_total,
)
from paintflow.operators.dictionaries import (
    parse_dictionary_entries,
    parse_model_entries,
    find_skipped_entries,
    build_missing_code_rows,
    upsert_dictionary,
    deduplicate_entries,
)
from paintflow.operators.merge import upsert
from paintflow.operators.positions import clear_vehicles, build_new_positions
from paintflow.schemas import SOURCE_SCHEMAS, column_names
from paintflow.session import cached
from paintflow.sources.mapped import MappedTable, read_mapped
from paintflow.sources.store import Run, Snapshot, Store
from paintflow.sources.tables import Source

logger = logging.getLogger(__name__)

# Source tables that this module's jobs and the tracking service can maintain in the store.
_MASTER_TABLES = {
    "rb_positions": POSITIONS,
    "process_areas": PROCESS_AREAS,
    "code_dictionary": CODE_DICTIONARY,
    "model_map": MODEL_MAP,
    "inspections": INSPECTIONS,
}


def source_from_store(store: Store, fallback: Source) -> Source:
    """Return a source that reads master data from the store if present, else from ``fallback``."""
    return lambda name: source_from_snapshot(store.latest(), fallback)(name)


def source_from_snapshot(snapshot: Snapshot, fallback: Source) -> Source:
    """Like ``source_from_store``, but pinned to one snapshot and isolated from concurrent writes."""

    def read(name: str) -> DataFrame:
        table = _MASTER_TABLES.get(name)
        if table is None or not snapshot.has(table):
            return fallback(name)
        return snapshot.read(table).select(*column_names(SOURCE_SCHEMAS[name]))

    return read


def land_sources(store: Store, sources: Mapping[str, Sequence[MappedTable]]) -> None:
    """Overwrite the stored copies of source tables, which jobs read through ``source_from_store``.

    Each copy is built from one or more file or database tables with their own schemas. All copies
    are committed atomically, so a bad mapping or a failed read leaves the previous ones in place.
    """
    if unknown_tables := sorted({*sources} - {*_MASTER_TABLES}):
        raise ValueError(
            f"{unknown_tables} cannot be landed whole; choose from {sorted(_MASTER_TABLES)}"
        )
    with store.run("land_sources") as run:
        source_dfs = {
            name: read_mapped(store.spark, name, parts)
            for name, parts in sources.items()
        }
        if "rb_positions" in source_dfs:
            set_position_partitioning(run, source_dfs["rb_positions"].count())
        run.replace_all({_MASTER_TABLES[name]: df for name, df in source_dfs.items()})
        for name in sources:
            mark_replaced(run, _MASTER_TABLES[name])
        row_count = sum(run.read(_MASTER_TABLES[name]).count() for name in sources)
        run.report(
            candidate_count=row_count,
            upserted_count=row_count,
            message=", ".join(sources),
        )


def seed_positions(
    store: Store,
    files: DataFrame,
    now: datetime,
    clear_first: bool = False,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Create a position for each configured device that has none, and return the new positions.

    ``clear_first`` starts from an empty table. The log reports untagged devices and compares the
    position count with the total declared in the files. Pass an existing ``load_entries`` result
    as ``entries`` to avoid parsing the files again.
    """
    with store.run("seed_positions") as run:
        configured_devices = get_configured_devices(
            load_entries(files) if entries is None else entries
        )
        untagged_devices = configured_devices.filter(F.col("tag") == "").select(
            *DEVICE_ORDER
        )
        untagged_message = warn_about_rows(untagged_devices, "devices without a tag")
        existing_positions = run.read_declared(
            POSITIONS, SOURCE_SCHEMAS["rb_positions"]
        )
        if clear_first:
            new_positions = run.replace(
                POSITIONS,
                build_new_positions(
                    existing_positions.limit(0), configured_devices, now
                ),
            )
            propagate_changes(run, POSITIONS)
        else:
            new_positions = run.append(
                POSITIONS,
                build_new_positions(existing_positions, configured_devices, now),
            )
            hand_on_positions(run, new_positions)
        created_count, stored_count, declared_count = new_positions.agg(
            F.count("*"),
            run.read(POSITIONS).agg(F.count("*")).scalar(),
            declared_total(files).scalar(),
        ).first()
        repartition_positions_if_needed(run, stored_count)
        count_message = (
            f"{stored_count} positions for {declared_count} declared devices"
        )
        if declared_count is not None and stored_count != declared_count:
            logger.warning(count_message)
        run.report(
            upserted_count=created_count, message=f"{count_message}; {untagged_message}"
        )
    return new_positions


def clear_positions(store: Store, tags: DataFrame) -> None:
    """Clear the vehicle data of positions whose ``tag`` is in ``tags``. Unknown tags are ignored."""
    with store.run("clear_positions") as run:
        matched_positions = run.read(POSITIONS).join(
            tags.select("tag").distinct(), "tag"
        )
        run.update(POSITIONS, matched_positions, lambda df: clear_vehicles(df, tags))
        hand_on_positions(run, matched_positions)


def hand_on_positions(run: Run, changed: DataFrame) -> None:
    """Propagate the ``id`` values of changed positions to the live overview."""
    propagate_changed_keys(
        run, POSITIONS, lambda: changed.select(F.col("id").alias("position_id"))
    )


def load_dictionaries(store: Store, files: DataFrame, now: datetime) -> None:
    """Upsert process areas and carrier types from documents. Reloading creates no duplicates."""
    entries = parse_dictionary_entries(files)
    deduplicated = deduplicate_entries(entries, ["kind", "code"])
    carriers = deduplicated.filter(F.col("kind") == "carrier")
    areas = deduplicated.filter(F.col("kind") == "area").select(
        F.col("code").alias("area_name"), "description", "sort_order"
    )
    with store.run("load_dictionaries") as run, cached(entries):
        # Write this first to populate the cache, so the documents are parsed only once.
        run.replace(SKIPPED_ENTRIES, find_skipped_entries(entries))
        existing_areas = run.read_declared(
            PROCESS_AREAS, SOURCE_SCHEMAS["process_areas"]
        )
        existing_codes = run.read_declared(
            CODE_DICTIONARY, SOURCE_SCHEMAS["code_dictionary"]
        )
        run.replace_all(
            {
                PROCESS_AREAS: upsert_dictionary(
                    existing_areas, areas, ["area_name"], now
                ),
                CODE_DICTIONARY: upsert_dictionary(
                    existing_codes, carriers, ["kind", "code"], now
                ),
            }
        )
        areas, codes = run.read(PROCESS_AREAS), run.read(CODE_DICTIONARY)
        propagate_changed_keys(
            run,
            PROCESS_AREAS,
            lambda: positions_with_changed_areas(run, existing_areas, areas),
        )
        propagate_changed_keys(
            run,
            CODE_DICTIONARY,
            lambda: positions_with_renamed_codes(run, existing_codes, codes),
        )
        run.report(
            message=warn_about_rows(
                run.read(SKIPPED_ENTRIES), "skipped dictionary entries"
            )
        )


def load_model_map(store: Store, files: DataFrame) -> None:
    """Upsert model names from documents. Each entry replaces the entire row for its model."""
    entries = parse_model_entries(files)
    with store.run("load_model_map") as run, cached(entries):
        run.replace(SKIPPED_MODELS, find_skipped_entries(entries))
        existing_models = run.read_declared(MODEL_MAP, SOURCE_SCHEMAS["model_map"])
        models = upsert(
            existing_models, deduplicate_entries(entries, ["model"]), MODEL_MAP.key
        )
        run.replace(MODEL_MAP, models)
        run.report(
            message=warn_about_rows(run.read(SKIPPED_MODELS), "skipped model entries")
        )


def add_unseen_codes(run: Run, body_events: DataFrame, now: datetime) -> int:
    """Insert the events' new body, colour and platform codes and return the number inserted."""
    existing_codes = run.read_declared(
        CODE_DICTIONARY, SOURCE_SCHEMAS["code_dictionary"]
    )
    with cached(build_missing_code_rows(existing_codes, body_events, now)) as new_codes:
        count = new_codes.count()
        if count:
            codes = run.replace(
                CODE_DICTIONARY, existing_codes.unionByName(new_codes).hint("rebalance")
            )
            propagate_changed_keys(
                run,
                CODE_DICTIONARY,
                lambda: positions_with_renamed_codes(run, existing_codes, codes),
            )
    return count


def discover_codes(store: Store, body_events: DataFrame, now: datetime) -> None:
    """Call ``add_unseen_codes`` in a separate run."""
    with store.run("discover_codes") as run:
        run.report(upserted_count=add_unseen_codes(run, body_events, now))
