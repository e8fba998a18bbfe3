"""Plans for master data: dictionaries, model names and project orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs import landing, master_data
from paintflow.jobs.tables import CODE_DICTIONARY, MODEL_MAP, ORDERS, PROCESS_AREAS
from paintflow.operators.dictionaries import (
    union_areas_and_carriers,
    rank_by_sort_order,
)
from paintflow.operators.merge import flag_new_ids
from paintflow.plans.plant import AS_OF, PlantTables


def load_dictionaries(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the dictionary documents and return the updated process areas and carrier types."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store(
        {PROCESS_AREAS: "process_areas", CODE_DICTIONARY: "code_dictionary"}
    )
    master_data.load_dictionaries(store, plant.files("dictionary"), now)
    loaded_df = union_areas_and_carriers(
        flag_new_ids(store.read(PROCESS_AREAS), plant.areas),
        flag_new_ids(store.read(CODE_DICTIONARY), plant.codes),
    )
    detail_columns = (
        "code_name",
        "description",
        "sort_order",
        "created_at",
        "updated_at",
    )
    return loaded_df.select("kind", "code", "id", *detail_columns, "is_new")


def list_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process areas and carrier types, each ranked in process order."""
    plant = PlantTables(spark, data_dir)
    return rank_by_sort_order(union_areas_and_carriers(plant.areas, plant.codes))


def upsert_model_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model documents into the model map and return the updated table."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store({MODEL_MAP: "model_map"})
    master_data.load_model_map(store, plant.files("models"))
    return store.read(MODEL_MAP)


def replace_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landed orders with the source snapshot and report the change to each order."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store({ORDERS: "landed_orders"})
    return landing.replace_snapshot(store, ORDERS, plant.orders)


def upsert_project_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source orders into the landed orders, preserving first-load times and old orders."""
    plant = PlantTables(spark, data_dir)
    return landing.upsert_orders(
        plant.trial_store({ORDERS: "landed_orders"}), plant.orders
    )
