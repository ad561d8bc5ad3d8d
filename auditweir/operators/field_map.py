"""Data-driven field mapping: rows of (`source_path`, `ecs_path`), so that renaming a field needs no code change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from auditweir.functions.json_layout import minify, split_container, type_of, set_paths
from auditweir.functions.json_text import (
    decode_members,
    json_type,
    build_nested_struct,
    set_json_values,
)
from auditweir.schemas import POSITION_COLUMNS

# Each mapping adds a column to the query plan. A search index also rejects more fields than this.
MAX_MAPPINGS = 1000


def load_mapping(field_map: DataFrame) -> dict[str, str]:
    """Collect the field map as a dict of dotted source path to dotted ECS path, skipping rows with a null path."""
    rows = field_map.select("source_path", "ecs_path").dropna().take(MAX_MAPPINGS + 1)
    if len(rows) > MAX_MAPPINGS:
        raise ValueError(f"a field map can have at most {MAX_MAPPINGS} mappings")
    return dict(sorted(rows))


def extract_mapped_values(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Return one row per event and non-null mapped field, with the value's type and content."""
    raw_values = col("originals")
    entries = [
        struct(
            lit(source),
            lit(target),
            col(_member_column_name(index)).alias("value"),
            raw_values[index].alias("text"),
        )
        for index, (source, target) in enumerate(mapping.items())
    ]
    entry_array = array(*entries).cast(
        "array<struct<source_path:string,ecs_path:string,value:variant,text:string>>"
    )
    exploded = _decode_source_fields(records, mapping).select(
        *POSITION_COLUMNS, inline(entry_array)
    )
    value = col("value")
    value_type = col("value_type")
    number_value = coalesce(value.try_cast("double"), col("text").try_cast("double"))
    element_count = coalesce(
        array_size(expr(split_container("text"))),
        array_size(value.try_cast("array<variant>")),
    )
    return (
        exploded.withColumn(
            "value_type", coalesce(expr(type_of("text")), json_type(value))
        )
        .filter(value_type != "null")
        .withColumns(
            {
                "text_value": when(
                    value_type.isin("string", "boolean"), value.try_cast("string")
                ),
                "number_value": when(value_type == "number", number_value),
                "element_count": when(value_type == "array", element_count),
            }
        )
        .drop("value", "text")
    )


def build_mapped_documents(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Build one `document` struct per event, nested by ECS path, with variant leaf fields.

    If several sources share an ECS path, the first non-null value in mapping order is used. A value that cannot be
    represented as a variant is kept as raw JSON text, and its source path is listed in `text_paths`.
    """
    columns_by_target: dict[str, list[str]] = {}
    for index, target in enumerate(mapping.values()):
        columns_by_target.setdefault(target, []).append(_member_column_name(index))
    for target in columns_by_target:
        if any(other.startswith(f"{target}.") for other in columns_by_target):
            raise ValueError(f"{target} is mapped both as a value and as an object")
    leaves = {
        columns[0]: coalesce(
            *[when(~is_variant_null(name), col(name)) for name in columns]
        )
        for columns in columns_by_target.values()
    }
    document = build_nested_struct(
        {
            columns[0]: tuple(target.split("."))
            for target, columns in columns_by_target.items()
        }
    )
    raw_values = {
        _member_column_name(index): col("originals")[index]
        for index in range(len(mapping))
    }
    unparsed_paths = [
        when(isnull(name) & raw_values[name].isNotNull(), source)
        for name, source in zip(raw_values, mapping)
    ]
    coalesced_values = {
        name: coalesce(name, raw_value.cast("variant"))
        for name, raw_value in raw_values.items()
    }
    text_paths = array_compact(array(*unparsed_paths).cast("array<string>"))
    decoded = (
        _decode_source_fields(records, mapping)
        .withColumn("text_paths", text_paths)
        .withColumns(coalesced_values)
    )
    return decoded.withColumns(leaves).select(
        *POSITION_COLUMNS, document.alias("document"), "text_paths"
    )


def with_mapped_fields(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Copy the mapped fields from the event in `msg_value` into the JSON string `document`, preserving JSON types.

    A value overwrites the existing one and any non-object along its path; missing or null values are skipped.
    Mappings are applied in order of ECS path, then source path. `mapped_paths` lists the paths that were set.
    """
    sorted_mappings = sorted((target, source) for source, target in mapping.items())
    targets = {
        _member_column_name(index): target
        for index, (target, _) in enumerate(sorted_mappings)
    }
    sources = {
        _member_column_name(index): tuple(source.split("."))
        for index, (_, source) in enumerate(sorted_mappings)
    }
    decoded = decode_members(records, "msg_value", sources) if mapping else records
    decoded = decoded.withColumns(
        {name: expr(f"if(is_variant_null({name}), NULL, {name})") for name in targets}
    )
    raw_values = {
        name: f"nullif(originals[{index}], 'null')"
        for index, name in enumerate(targets)
    }
    matched_targets = [
        when(isnotnull(name) | expr(raw_values[name]).isNotNull(), target)
        for name, target in targets.items()
    ]
    paths = array(*matched_targets).cast("array<string>")
    updates = [(tuple(target.split(".")), name) for name, target in targets.items()]
    document = set_json_values("document", updates)
    if mapping:
        patch_sql = set_paths(
            minify("document"), [(path, raw_values[name]) for path, name in updates]
        )
        document = when(isnull("originals"), document).otherwise(expr(patch_sql))
    mapped = decoded.withColumns(
        {"document": document, "mapped_paths": array_join(array_distinct(paths), ",")}
    )
    return mapped.drop(*targets, "originals")


def _decode_source_fields(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    paths = {
        _member_column_name(index): tuple(source.split("."))
        for index, source in enumerate(mapping)
    }
    decoded = decode_members(records, "msg_value", {**paths, "kind": ("kind",)})
    return decoded.filter(col("kind").try_cast("string") == "Event")


def _member_column_name(index: int) -> str:
    return f"member_{index}"
