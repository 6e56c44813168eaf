"""Excel workbooks in the drop folder: project templates, dictionaries and their backups."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from plotmill.functions.cells import as_text
from plotmill.functions.text import literal
from plotmill.session import ship_package
from plotmill.sources import file_access, xlsx
from plotmill.sources.drop_folder import IS_WORKBOOK

TEMPLATE_FILE = "project_template.xlsx"


def scan_workbooks(files: DataFrame, last_row: int | None = None) -> DataFrame:
    """Parse every workbook for use with ``get_cells``, ``get_readable_workbooks`` and ``get_unreadable_workbooks``.

    Cells below ``last_row`` are omitted, but corruption in those rows still makes a workbook unreadable.
    """
    ship_package(files.sparkSession)
    workbooks = file_access.with_bytes(files.where(IS_WORKBOOK)).select(
        "packet_id", "file_name", "file_bytes"
    )
    parse_batches = partial(xlsx.read_batches, last_row=last_row)
    return workbooks.where("file_bytes IS NOT NULL").mapInArrow(
        parse_batches, from_arrow_schema(xlsx.CELL_SCHEMA)
    )


def get_cells(scanned_df: DataFrame) -> DataFrame:
    """Return the non-empty cells below the header row, each with its column header."""
    return scanned_df.where("row_no IS NOT NULL").drop("problem")


def get_readable_workbooks(scanned_df: DataFrame) -> DataFrame:
    """Return the workbooks that parsed successfully, including empty ones."""
    return scanned_df.where("row_no IS NULL AND problem IS NULL").select(
        "packet_id", "file_name"
    )


def get_unreadable_workbooks(scanned_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed to parse, with their error messages."""
    return scanned_df.where("problem IS NOT NULL").select(
        "packet_id", "file_name", "problem"
    )


def sheet_rows(cells: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Pivot cells into one row per sheet row, with a column for each ``name: heading`` pair.

    Each value is a struct of ``column_no``, ``cell_text`` and ``is_number``, or null if the cell is missing.
    """
    cell_expr = "struct(column_no, cell_text, is_number)"
    return cells.groupBy("packet_id", "file_name", "row_no").agg(
        *(
            expr(
                f"min({cell_expr}) FILTER (WHERE heading = {literal(heading)}) AS {name}"
            )
            for name, heading in headings.items()
        )
    )


def templates(files: DataFrame) -> DataFrame:
    """Return the project from the first data row of each packet's template, ignoring later rows."""
    scanned_df = scan_workbooks(
        files.where(f"file_name = '{TEMPLATE_FILE}'"), last_row=2
    )
    headings = {name: name for name in ("project_key", "project_name", "curator")}
    return sheet_rows(get_cells(scanned_df), headings).selectExpr(
        "packet_id",
        f"{as_text('project_key.cell_text')} AS projectkey",
        "project_name.cell_text AS project_name",
        "curator.cell_text AS curator",
    )
