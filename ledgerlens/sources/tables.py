"""Reading the input tables with their declared schemas.

``read_table`` compares the file schema with the declared one before reading, so a changed
upstream type fails the job at once instead of producing silently different numbers. Only the
footer metadata is read for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """The stored schema differs from the declared one."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, where: str = "") -> None:
    found_fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif found_fields[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {found_fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"schema mismatch{' in ' + where if where else ''}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType, verify: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; with ``verify`` raise on a stored-type mismatch."""
    if verify:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one of the known tables from a folder holding ``<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], verify=verify)
