"""Create warehouse tables from the data dictionary and detect schema drift between the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plotmill.functions.text import quoted
from plotmill.model import Table
from plotmill.session import create_metadata_df
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import build_manifest

USERS = "users"
# Columns of the users table, all required strings.
USER_COLUMNS = ("firstname", "lastname", "country", "username", "password", "email")

PENDING_FILES = "waiting_files"
REJECTED_FIELDS = "refused_fields"

# Schema drift directions: a column exists only in the dictionary, or only in the warehouse.
MISSING_IN_WAREHOUSE = "sch_missing_in_pg"
MISSING_IN_DICTIONARY = "pg_missing_in_sch"

# Parquet has no geometry type and does not enforce NOT NULL, so column comments record both.
REQUIRED_COMMENT = "required"
GEOMETRY_COMMENT = "geometry as hexadecimal well-known binary"

# Several dictionary types map to the same Spark type, so column metadata records the declared type.
DECLARED_TYPE = "declared_type"


def build_table_schema(table: Table) -> StructType:
    """Build the warehouse schema for a dictionary table. Child tables get a leading ``rid`` key."""
    column_ddls = (
        [f"rid bigint COMMENT '{REQUIRED_COMMENT}'"] if table.rules.is_child else []
    )
    for field in table.fields:
        column_ddl = (
            f"{quoted(field.name)} {field.stored_type if field.is_known else 'string'}"
        )
        if field.is_geometry:
            column_ddl += f" COMMENT '{GEOMETRY_COMMENT}'"
        elif field.name == table.rules.key and not table.rules.is_child:
            column_ddl += f" COMMENT '{REQUIRED_COMMENT}'"
        column_ddls.append(column_ddl)
    schema = StructType.fromDDL(", ".join(column_ddls))
    for field in table.fields:
        schema[field.name].metadata[DECLARED_TYPE] = field.data_type
    return schema


def create_tables(warehouse: Warehouse, dictionary: Dictionary) -> DataFrame:
    """Create missing tables, skipping any with fields of unknown type, and return those fields."""
    for table in dictionary.values():
        if not table.unknown:
            warehouse.create(table.name, build_table_schema(table))
    users_ddl = ", ".join(
        f"{name} string COMMENT '{REQUIRED_COMMENT}'" for name in USER_COLUMNS
    )
    warehouse.create(USERS, StructType.fromDDL(users_ddl))
    rejected_fields = [
        (table.name, field.name, field.data_type)
        for table in dictionary.values()
        for field in table.unknown
    ]
    return create_metadata_df(
        warehouse.spark,
        rejected_fields,
        "table_name string, field_name string, data_type string",
    )


def run_daily_setup(
    warehouse: Warehouse, dictionary: Dictionary, files_df: DataFrame
) -> DataFrame:
    """Create missing tables, then write the rejected fields and the manifest of pending files.

    Returns the catalog's column listing for the dictionary tables and ``users``.
    """
    warehouse.replace(REJECTED_FIELDS, create_tables(warehouse, dictionary))
    warehouse.replace(PENDING_FILES, build_manifest(files_df, dictionary))
    return warehouse.columns([*dictionary, USERS]).selectExpr(
        "table_name",
        "column_no",
        "column_name",
        f"IF(comment = '{GEOMETRY_COMMENT}', 'geometry', data_type) AS column_type",
        f"comment <=> '{REQUIRED_COMMENT}' AS is_required",
    )


def detect_schema_drift(
    warehouse: Warehouse, dictionary: Dictionary, table_names: Sequence[str]
) -> DataFrame:
    """Return the given tables' columns that exist only in the dictionary or only in the warehouse."""
    declared_df = create_metadata_df(
        warehouse.spark,
        [
            (name, field, True)
            for name in table_names
            if name in dictionary
            for field in dictionary[name].names
        ],
        "table_name string, field_name string, is_declared boolean",
    )
    stored_df = warehouse.columns(table_names).selectExpr(
        "table_name", "column_name AS field_name", "true AS is_stored"
    )
    return (
        declared_df.join(stored_df, ["table_name", "field_name"], "full")
        .where("is_declared IS NULL OR is_stored IS NULL")
        .selectExpr(
            "table_name",
            "field_name",
            f"IF(is_declared, '{MISSING_IN_WAREHOUSE}', '{MISSING_IN_DICTIONARY}') AS direction",
        )
    )
