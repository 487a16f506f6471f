"""Publish the data product declaration as JSON alongside the datasets for consumers to read."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from farelake import product
from farelake.operators.quality import type_word
from farelake.plans.checks import check_quality
from farelake.schemas import LONG, TEXT, schema
from farelake.sources.paths import LakePath
from farelake.sources.warehouse import FOLDERS, Warehouse

ENTRY_SCHEMA = schema(
    kind=TEXT,
    dataset=TEXT,
    name=TEXT,
    folder=TEXT,
    declared=TEXT,
    description=TEXT,
    current_value=LONG,
)


def declaration_path(warehouse: Warehouse) -> LakePath:
    return warehouse.base / "product/declaration.json"


def release_product(warehouse: Warehouse) -> DataFrame:
    """Write the declaration with current dataset statistics and read its entries back.

    A column's `current_value` is its count of non-null values of the declared type in the data files.
    """
    entries = [
        entry
        for dataset in product.COLUMNS
        for entry in _build_column_entries(warehouse, dataset)
    ]
    for metric, value, threshold, _ in check_quality(warehouse).collect():
        dataset, description = product.COUNTERS[metric]
        entries.append(
            (
                "counter",
                dataset,
                metric,
                FOLDERS[dataset],
                threshold,
                description,
                value,
            )
        )
    declaration = product.OVERVIEW | {
        "entries": [dict(zip(ENTRY_SCHEMA.names, entry)) for entry in entries]
    }

    path = declaration_path(warehouse)
    path.parent.retire()
    path.write_text(json.dumps(declaration, indent=2))
    reader = warehouse.spark.read.schema(
        schema(entries=ArrayType(ENTRY_SCHEMA))
    ).option("multiLine", True)
    return reader.json(path.literal_glob).select(F.inline("entries"))


def _build_column_entries(warehouse: Warehouse, dataset: str) -> list[tuple]:
    stored_df = warehouse.layers()[dataset].read_as_stored()
    declared_columns = product.COLUMNS[dataset]
    actual_types = {field.name: type_word(field) for field in stored_df.schema}
    matching_columns = [
        name
        for name, (data_type, _) in declared_columns.items()
        if actual_types.get(name) == data_type
    ]
    non_null_counts = dict(
        zip(
            matching_columns,
            stored_df.agg(*map(F.count, [*matching_columns, "*"])).first(),
        )
    )
    return [
        (
            "column",
            dataset,
            name,
            FOLDERS[dataset],
            data_type,
            description,
            non_null_counts.get(name, 0),
        )
        for name, (data_type, description) in declared_columns.items()
    ]
