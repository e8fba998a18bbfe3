"""Register a store's tables in the catalog so they can be queried by name in SQL."""

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql.types import StructType

from paintflow.jobs.glossary import COLUMN_COMMENTS, TABLE_COMMENTS
from paintflow.jobs.tables import RAW_SERIAL
from paintflow.session import map_concurrently
from paintflow.sources import catalog
from paintflow.sources.store import Run, Store, Table

# Publishing reads and then modifies the catalog, so two stores must not publish concurrently.
_PUBLISH_LOCK = threading.Lock()


def publish(store: Store, database: str, published: Sequence[Table]) -> None:
    """Register the current version of each table in the catalog, with table and column comments.

    A single statement switches all partitions of a table atomically, so a query sees either the
    old version or the new one, never a mix.
    """
    with store.run("publish") as run, _PUBLISH_LOCK:
        catalog.create_database(store.spark, database, f"{store.root}/database")
        map_concurrently(store.spark, partial(_publish_table, run, database), published)
        run.report(message=f"published {len(published)} tables in {database}")


def _publish_table(run: Run, database: str, table: Table) -> None:
    schema = StructType(
        [field for field in run.schema(table) if field.name != RAW_SERIAL]
    )
    location = catalog.build_location_glob(
        run.data.path, run.folders(table) or [f"{table.name}/empty"]
    )
    comments = TABLE_COMMENTS[table.name], COLUMN_COMMENTS
    catalog.register_external_table(
        run.spark, database, table.name, location, schema, *comments
    )
