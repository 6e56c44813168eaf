"""Staged packets: files already parsed into raw string columns, but not yet cast or cleaned."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from plotmill.functions import cells
from plotmill.functions.text import literal
from plotmill.model import Field, Table
from plotmill.operators.cleaning import utc_timestamp_literal, cast_rows
from plotmill.operators.joins import lookup

HEADER = Table.standard(
    "dataHeader",
    Field("primarykey"),
    Field("plotid"),
    Field("datevisited", "date"),
    Field("ecologicalsiteid"),
    Field("longitude_nad83", "numeric"),
    Field("latitude_nad83", "numeric"),
    Field("elevation", "integer"),
    Field("notes"),
    Field("projectkey"),
)
LPI = Table.standard(
    "dataLPI",
    Field("primarykey"),
    Field("linekey"),
    Field("reckey"),
    Field("formdate", "date"),
    Field("observer"),
    Field("pointnbr", "integer"),
    Field("pointloc", "numeric"),
    Field("layer"),
    Field("code"),
    Field("chkbox", "bit"),
)
HEIGHT = Table.standard(
    "dataHeight",
    Field("primarykey"),
    Field("reckey"),
    Field("formdate", "date"),
    Field("measure", "integer"),
    Field("linelengthamount", "integer"),
    Field("pointnbr", "integer"),
    Field("growthform"),
    Field("species"),
    Field("height", "numeric"),
    Field("chkbox", "bit"),
    Field("showcheckbox", "bit"),
)
GAP = Table.standard(
    "dataGap",
    Field("primarykey"),
    Field("reckey"),
    Field("formdate", "date"),
    Field("linelengthamount", "integer"),
    Field("rectype"),
    Field("gapstart", "integer"),
    Field("gapend", "integer"),
    Field("perennials", "bit"),
)
MEASURES = (
    "baresoilcover",
    "totalfoliarcover",
    "shrubcover",
    "grasscover",
    "meanheight",
)
INDICATORS = Table.standard(
    "geoIndicators",
    Field("primarykey"),
    *(Field(name, "numeric") for name in MEASURES),
    Field("wkb_geometry", "geometry"),
)

CHILD_TABLES = (LPI, HEIGHT, GAP, INDICATORS)


@dataclass(frozen=True)
class Staged:
    """A table definition and its raw rows, which have ``packet_id`` and one string column per field."""

    table: Table
    raw: DataFrame

    def judged(self, *field_names: str) -> DataFrame:
        """Cast the given fields (default: all), keeping the raw values and adding the ``is_sound`` validity flag."""
        fields = [self.table.field(name) for name in field_names] or self.table.fields
        return cast_rows(self.raw, fields)

    def typed(self, *field_names: str) -> DataFrame:
        """Return ``packet_id`` and the cast values of the given fields (default: all)."""
        return self.judged(*field_names).select(
            "packet_id", *(field_names or self.table.names)
        )

    def keys(self) -> DataFrame:
        """Return the table name, packet ID and parsed visit key of every row."""
        return self.raw.selectExpr(
            self.name_column,
            "packet_id",
            f"{cells.as_text('primarykey')} AS primarykey",
        )

    @property
    def name_column(self) -> str:
        """SQL expression for the ``table_name`` column in multi-table reports."""
        return f"{literal(self.table.name)} AS table_name"


def get_packet_projects(packets: DataFrame) -> DataFrame:
    """Return each packet with the project from its first template row, ignoring later rows."""
    return packets.selectExpr("*", "get(template_rows, 0) AS template").selectExpr(
        "packet_id",
        "received_at",
        f"{cells.as_text('template.project_key')} AS projectkey",
        "template.project_name",
        "template.curator",
    )


def project_keys(packets: DataFrame) -> DataFrame:
    """Return ``packet_id`` and ``projectkey`` for every packet."""
    return get_packet_projects(packets).select("packet_id", "projectkey")


def split_by_receipt(
    df: DataFrame, packets: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from packets received before ``cutoff`` and the rest, including unknown packets."""
    earlier_packets = packets.where(
        packets.received_at < utc_timestamp_literal(cutoff)
    ).select("packet_id")
    return lookup(df, earlier_packets, ["packet_id"], "left_semi"), lookup(
        df, earlier_packets, ["packet_id"], "left_anti"
    )
