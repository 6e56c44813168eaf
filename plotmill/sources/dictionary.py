"""The data dictionary, which defines each table's field names, order and data types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plotmill.functions.cells import as_integer
from plotmill.functions.text import clean_name, is_in
from plotmill.model import DATA_TYPES, Field, Table
from plotmill.sources import workbooks
from plotmill.storage import list_paths

# An edition is collected to build column lists for query plans, so it must fit in driver memory.
MAX_ROWS = 100_000

# Maps dictionary column names to their workbook headers.
HEADINGS = {
    "table_name": "Table",
    "field_name": "Field",
    "data_type": "DataType",
    "field_length": "Length",
}


def _clean_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "edition",
        "row_no",
        f"{clean_name('table_name')} AS table_name",
        f"{clean_name('field_name')} AS field_name",
        f"lower({clean_name('data_type')}) AS data_type",
        "field_length",
    )


def resolve_fields(df: DataFrame) -> DataFrame:
    """Clean the hand-edited rows and deduplicate them by edition, table and field.

    A duplicated field takes ``row_no`` from its first occurrence, and its type and length from the last.
    """
    return (
        _clean_rows(df)
        .groupBy("edition", "table_name", "field_name")
        .agg(
            expr("min(row_no) AS row_no"),
            expr("max_by(data_type, row_no) AS data_type"),
            expr("max_by(field_length, row_no) AS field_length"),
        )
    )


def list_fields(df: DataFrame) -> DataFrame:
    """List every edition's fields with their position in the table and whether their type is supported."""
    return resolve_fields(df).selectExpr(
        "edition",
        "table_name",
        "field_name",
        "row_number() OVER (PARTITION BY edition, table_name ORDER BY row_no) AS field_no",
        "data_type",
        "field_length",
        f"{is_in('data_type', DATA_TYPES)} AS is_known",
    )


class Dictionary(dict[str, Table]):
    """One edition of the data dictionary, mapping table names to their definitions."""

    @classmethod
    def of(cls, *tables: Table) -> Dictionary:
        return cls({table.name: table for table in tables})

    @classmethod
    def from_rows(cls, df: DataFrame, edition: int | None = None) -> Dictionary:
        """Load one edition (the latest by default) from a DataFrame of dictionary rows."""
        filtered_df = df if edition is None else df.where(f"edition = {edition}")
        # The dictionary is maintained by hand, so it is small enough to process in a single task.
        by_edition = _clean_rows(filtered_df).coalesce(1).groupBy("edition")
        editions_df = by_edition.agg(
            expr(
                f"slice(array_sort(collect_list(struct(*))), 1, {MAX_ROWS + 1}) AS entries"
            )
        )
        entries = editions_df.selectExpr("max_by(entries, edition)").first()[0] or []
        if len(entries) > MAX_ROWS:
            raise ValueError(f"The edition has more than {MAX_ROWS} rows.")
        fields_by_table: dict[str, dict[str, Field]] = defaultdict(dict)
        for entry in entries:
            fields_by_table[entry.table_name][entry.field_name] = Field(
                entry.field_name, entry.data_type, entry.field_length
            )
        return cls.of(
            *(
                Table.standard(name, *fields.values())
                for name, fields in fields_by_table.items()
            )
        )

    def usable(self, names: Iterable[str]) -> list[Table]:
        """Validate and return the named tables, failing before any data is read if one cannot be loaded."""
        tables = []
        for name in names:
            if name not in self:
                raise ValueError(f"The dictionary has no table {name!r}.")
            table = self[name]
            if table.unknown:
                unknown_fields = ", ".join(
                    f"{field.name} {field.data_type}" for field in table.unknown
                )
                raise ValueError(
                    f"Table {name!r} has fields of unknown type: {unknown_fields}."
                )
            key = table.rules.key
            if key not in table.names or table.field(key).kind != "text":
                raise ValueError(
                    f"Table {name!r} needs the text field {key!r} as its key."
                )
            tables.append(table)
        return tables


def read_dictionary(spark: SparkSession, path: str, which: int = 0) -> Dictionary:
    """Read the data dictionary from a workbook, a folder of ``*Schema*.xlsx`` workbooks or a Parquet table.

    For a folder, ``which`` is the index of the workbook to read, in file name order.
    """
    workbook_paths = (
        [path] if path.endswith(".xlsx") else list_paths(spark, f"{path}/*Schema*.xlsx")
    )
    workbook_paths = sorted(
        file_path
        for file_path in workbook_paths
        if not file_path.rpartition("/")[2].startswith("~$")
    )
    if not workbook_paths:
        return Dictionary.from_rows(spark.read.parquet(path))
    workbook_df = spark.read.load(workbook_paths[which], "binaryFile").selectExpr(
        "0L AS packet_id", "path AS file_name", "content AS file_bytes"
    )
    text_columns = ["table_name", "field_name", "data_type"]
    fields_df = workbooks.sheet_rows(
        workbooks.get_cells(workbooks.scan_workbooks(workbook_df)), HEADINGS
    ).selectExpr(
        "1 AS edition",
        "row_no",
        *(f"{name}.cell_text AS {name}" for name in text_columns),
        f"{as_integer('field_length.cell_text')} AS field_length",
    )
    dictionary = Dictionary.from_rows(
        fields_df.dropna(subset=text_columns[:2]).fillna({"data_type": ""})
    )
    if not dictionary:
        raise ValueError(
            f"{workbook_paths[which]} does not open as a dictionary workbook."
        )
    return dictionary
