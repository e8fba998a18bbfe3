"""Parse, upsert and look up process areas, code dictionaries and the model map."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.json_text import with_parsed_json
from paintflow.functions.times import instant_literal
from paintflow.functions.vehicles import parse_fixed_width, code_to_label
from paintflow.operators.digests import find_changed_keys
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import conform_schema, with_new_ids
from paintflow.operators.ordered import first_per_key, with_row_numbers

# Maps each code kind to the body value field that holds it.
VEHICLE_CODE_FIELDS = {
    "body": "body_type",
    "color": "color_code",
    "platform": "platform_code",
}
_ENTRY_COLUMNS = ("file_id", "file_name", "entry_no", "entry_json")


def parse_dictionary_entries(files: DataFrame) -> DataFrame:
    """Parse dictionary documents into one row per entry, with ``kind`` area or carrier.

    Missing text defaults to an empty string and a missing sort order to 0. ``problem`` is null for
    valid entries; an unreadable file produces a single row that reports the error.
    """
    document_schema = (
        "struct<process_areas: array<string>, carrier_types: array<string>>"
    )
    items_by_kind = F.create_map(
        F.lit("area"),
        "document.process_areas",
        F.lit("carrier"),
        "document.carrier_types",
    )
    is_readable = F.col("document").isNotNull()
    entry_lists = with_parsed_json(
        files, "json_text", document_schema, "document"
    ).select(
        "file_id",
        "file_name",
        is_readable.alias("readable"),
        F.explode_outer(F.when(is_readable, items_by_kind)).alias("kind", "items"),
    )
    entry_schema = """area_name string, type_code string, type_name_cn string, description string,
        sort_order string"""
    is_area = F.col("kind") == "area"
    code = F.when(is_area, F.col("entry.area_name")).otherwise(F.col("entry.type_code"))
    return _entries(entry_lists, entry_schema).select(
        *_ENTRY_COLUMNS,
        "kind",
        code.alias("code"),
        F.when(~is_area, F.coalesce("entry.type_name_cn", F.lit(""))).alias(
            "code_name"
        ),
        F.coalesce("entry.description", F.lit("")).alias("description"),
        F.coalesce(F.col("entry.sort_order").try_cast("int"), F.lit(0)).alias(
            "sort_order"
        ),
        _validation_error(code.isNull()),
    )


def parse_model_entries(files: DataFrame) -> DataFrame:
    """Parse model documents into entry rows, with ``problem`` as in ``parse_dictionary_entries``."""
    entry_lists = with_parsed_json(files, "json_text", "array<string>", "items")
    entry_lists = entry_lists.withColumn("readable", F.col("items").isNotNull())
    model = F.col("entry.model").try_cast("bigint")
    return _entries(
        entry_lists, "model string, type_name string, black_roof string"
    ).select(
        *_ENTRY_COLUMNS,
        model.alias("model"),
        "entry.type_name",
        "entry.black_roof",
        _validation_error(model.isNull() | F.col("entry.type_name").isNull()),
    )


def deduplicate_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the last valid entry for each key, ordered by file and then by list position."""
    valid_entries = entries.filter(F.col("problem").isNull())
    latest_entries = first_per_key(
        valid_entries, keys, [F.desc("file_id"), F.desc("entry_no")]
    )
    return latest_entries.drop(*_ENTRY_COLUMNS, "problem")


def find_skipped_entries(entries: DataFrame) -> DataFrame:
    """Return unreadable files and entries that are missing a required field."""
    return entries.filter(F.col("problem").isNotNull()).select(
        *_ENTRY_COLUMNS, "problem"
    )


def upsert_dictionary(
    target: DataFrame, entries: DataFrame, keys: list[str], now: datetime
) -> DataFrame:
    """Upsert ``entries`` into ``target``, setting ``updated_at`` even if the values are unchanged.

    Existing rows keep their id, their creation time and any columns absent from ``entries``.
    """
    source = entries.withColumn("updated_at", instant_literal(now))
    value_cols = [name for name in source.columns if name not in keys]
    joined = target.join(
        source.select(*keys, F.struct(*value_cols).alias("entry")), keys, "left"
    )
    is_matched = F.col("entry").isNotNull()
    updated = joined.withColumns(
        {
            name: F.when(is_matched, F.col("entry")[name]).otherwise(F.col(name))
            for name in value_cols
        }
    )
    return updated.select(*target.columns).unionByName(
        _build_insert_rows(target, source, keys, now)
    )


def build_missing_code_rows(
    dictionary: DataFrame, body_events: DataFrame, now: datetime
) -> DataFrame:
    """Build dictionary rows for codes that appear in the feed but not in the dictionary.

    The rows are marked as undefined and get a placeholder name, to be filled in manually.
    """
    fields = parse_fixed_width("value_text", rules.BODY_VALUE_FIELDS)
    code_cols = [
        fields[field].alias(kind) for kind, field in VEHICLE_CODE_FIELDS.items()
    ]
    first_seen = F.min_by("first_seen", "seq").alias("first_seen")
    combinations = (
        body_events.select(*code_cols, "seq", F.col("received_at").alias("first_seen"))
        .groupBy(*VEHICLE_CODE_FIELDS)
        .agg(first_seen, F.min("seq").alias("seq"))
    )
    observed_codes = (
        combinations.unpivot(
            ["seq", "first_seen"], list(VEHICLE_CODE_FIELDS), "kind", "code"
        )
        .groupBy("kind", "code")
        .agg(first_seen)
        .withColumn(
            "code_name",
            F.concat(code_to_label("kind", rules.UNDEFINED_CODE_LABELS), "code"),
        )
        .withColumn("is_defined", F.lit(False))
    )
    return _build_insert_rows(dictionary, observed_codes, ["kind", "code"], now)


def union_areas_and_carriers(areas: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Union process areas and carrier types in the dictionary schema. Areas have a null name."""
    area_codes = areas.withColumnRenamed("area_name", "code").withColumn(
        "kind", F.lit("area")
    )
    carriers = dictionary.filter(F.col("kind") == "carrier")
    return carriers.unionByName(area_codes, allowMissingColumns=True)


def rank_by_sort_order(codes: DataFrame) -> DataFrame:
    """Rank the codes within each kind by sort order (nulls last) and then by code."""
    flagged = codes.withColumn("unsorted", F.col("sort_order").isNull())
    sort_cols = ["unsorted", "sort_order", "code", "id"]
    return with_row_numbers(flagged, ["kind"], sort_cols, "list_no").select(
        "kind",
        F.col("list_no").cast("int"),
        "code",
        "code_name",
        "description",
        "sort_order",
    )


def with_code_names(
    df: DataFrame,
    dictionary: DataFrame,
    lookups: Mapping[str, tuple[str, str]],
    row_id: Column | str,
) -> DataFrame:
    """Add a name column for each ``name: (kind, code column)`` lookup. Unknown codes give null.

    All kinds share one lookup table, so Spark computes it only once.
    """
    lookup_table = dictionary.groupBy(
        F.concat("kind", F.lit(":"), "code").alias("code_key")
    ).agg(F.min_by("code_name", "id").alias("code_name"))
    join_keys = {name: f"{name}_key" for name in lookups}
    key_exprs = (
        f"concat('{kind}:', {code}) AS {join_keys[name]}"
        for name, (kind, code) in lookups.items()
    )
    enriched = keyed_input = df.selectExpr("*", *key_exprs)
    for name, key in join_keys.items():
        # Sample hot keys from the input so that sampling does not recompute the earlier joins.
        enriched = lookup_join(
            enriched,
            lookup_table.toDF(key, name),
            key,
            row_id,
            sample=keyed_input.sample,
        )
    return enriched.drop(*join_keys.values())


def find_renamed_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``code`` of entries whose name was added, removed or changed."""
    snapshots = (
        dictionary.select("id", "kind", "code", "code_name")
        for dictionary in (old, new)
    )
    return find_changed_keys(*snapshots, ["kind", "code"])


def find_keys_using_codes(df: DataFrame, codes: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` of rows that have one of the ``codes`` in the column for its kind."""
    fields = {**VEHICLE_CODE_FIELDS, "carrier": "carrier_type"}
    code_key_cols = [
        F.concat(F.lit(f"{kind}:"), name)
        for kind, name in fields.items()
        if name in df.columns
    ]
    target_codes = codes.select(
        F.concat("kind", F.lit(":"), "code").alias("code_key")
    ).distinct()
    used_codes = df.select(key, F.explode(F.array(*code_key_cols)).alias("code_key"))
    return lookup_join(used_codes, target_codes, "code_key", None, "left_semi").select(
        key
    )


def _entries(entry_lists: DataFrame, schema: str) -> DataFrame:
    exploded = entry_lists.select(
        "*", F.posexplode_outer("items").alias("place", "entry_json")
    )
    return exploded.filter(~F.col("readable") | F.col("place").isNotNull()).withColumns(
        {"entry_no": F.col("place") + 1, "entry": F.from_json("entry_json", schema)}
    )


def _validation_error(is_incomplete: Column) -> Column:
    error = F.when(~F.col("readable"), "unreadable_file").when(
        is_incomplete, "missing_field"
    )
    return error.alias("problem")


def _build_insert_rows(
    target: DataFrame, source: DataFrame, keys: list[str], now: datetime
) -> DataFrame:
    inserts = with_new_ids(source.join(target, keys, "left_anti"), target, keys)
    inserts = inserts.withColumns(
        dict.fromkeys(("created_at", "updated_at"), instant_literal(now))
    )
    return conform_schema(inserts, target.schema).select(*target.columns)
