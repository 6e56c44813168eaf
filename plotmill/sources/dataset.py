"""Access to the folder of Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.model import Table
from plotmill.operators import visits
from plotmill.operators.points import with_header_point
from plotmill.operators.raster import Raster
from plotmill.sources import staged
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import FILE_SCHEMA, stream_parquet, apply_corrections
from plotmill.sources.staged import Staged

STAGED_FILES = {
    staged.HEADER: "data_header",
    staged.LPI: "data_lpi",
    staged.HEIGHT: "data_height",
    staged.GAP: "data_gap",
    staged.INDICATORS: "geo_indicators",
}

SCHEMAS = {
    "drop_files": FILE_SCHEMA,
    "corrected_files": FILE_SCHEMA,
    "ingest_log": """packet_id bigint, table_name string, logged_at timestamp_ntz, status string,
        reason string""",
    "data_dictionary": """edition int, row_no int, table_name string, field_name string,
        data_type string, field_length int""",
    "staged_packets": """packet_id bigint, received_at timestamp_ntz,
        template_rows array<struct<project_key string, project_name string, curator string>>""",
    "gis_polygons": """polygon_id bigint, layer string, mlra_name string, mlrarsym string,
        na_l1name string, na_l2name string, us_l3name string, us_l4name string, stusps string,
        rings array<array<struct<x double, y double>>>""",
    "landcover_tiles": "tile_x int, tile_y int, pixels array<smallint>",
    "landcover_classes": "class_value bigint, class_name string",
    **{
        name: ", ".join(
            ["packet_id bigint", *(f"{column} string" for column in table.names)]
        )
        for table, name in STAGED_FILES.items()
    },
}


class Dataset:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path_of(name), SCHEMAS[name])

    def corrected_folder(self) -> DataFrame:
        """Return the drop folder with all sender updates and deletions applied."""
        return apply_corrections(self.read("drop_files"), self.read("corrected_files"))

    def staged(self, table: Table) -> Staged:
        return Staged(table, self.read(STAGED_FILES[table]))

    def staged_stream(self, table: Table) -> Staged:
        return Staged(table, self.stream(STAGED_FILES[table]))

    def header(self) -> Staged:
        return self.staged(staged.HEADER)

    def children(self) -> list[Staged]:
        """Return the staged child tables, whose rows reference a header row."""
        return [self.staged(table) for table in staged.CHILD_TABLES]

    def all_staged(self) -> list[Staged]:
        return [self.header(), *self.children()]

    def dictionary(self) -> Dictionary:
        """Return the latest edition of the data dictionary."""
        return Dictionary.from_rows(self.read("data_dictionary"))

    def project_keys(self) -> DataFrame:
        return staged.project_keys(self.read("staged_packets"))

    def raster(self) -> Raster:
        return Raster(self.read("landcover_tiles"), self.read("landcover_classes"))

    def visits(self) -> DataFrame:
        """Return the unambiguous visits with their point locations."""
        return with_header_point(visits.get_unambiguous_rows(self.header().typed()))

    def measured_visits(self) -> DataFrame:
        """Return the unambiguous visits that have exactly one current row of indicators."""
        indicators = self.staged(staged.INDICATORS).typed()
        return with_header_point(
            visits.join_indicators(self.header().typed(), indicators)
        )
