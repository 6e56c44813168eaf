"""Tables, fields and the per-table rules that the data dictionary does not state."""

from __future__ import annotations

from dataclasses import dataclass

HEADER = "dataHeader"
INDICATORS = "geoIndicators"
PROJECTS = "tblProject"

# The tables of a standard packet, in load order: the header is the parent of the others.
CORE_TABLES = (
    "dataHeader",
    "dataGap",
    "dataHeight",
    "dataLPI",
    "dataSoilStability",
    "dataSpeciesInventory",
    "geoIndicators",
    "geoSpecies",
    "dataHorizontalFlux",
    "tblProject",
)

VISIT_KEY = "PrimaryKey"
PROJECT_KEY = "ProjectKey"
LOAD_TIME = "DateLoadedInDb"
GEOMETRY = "wkb_geometry"
LONGITUDE = "Longitude_NAD83"
LATITUDE = "Latitude_NAD83"

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"

# The dictionary's type names: how a cell of each is read, and the column type that stores it.
DATA_TYPES = {
    "text": ("text", "string"),
    "varchar": ("text", "string"),
    "geometry": ("text", "string"),
    "postgis.geometry": ("text", "string"),
    "smallint": ("smallint", "smallint"),
    "integer": ("int", "int"),
    "bigint": ("bigint", "bigint"),
    "bit": ("bit", "int"),
    "real": ("number", "float"),
    "double precision": ("number", "double"),
    "numeric": ("number", "double"),
    "date": ("date", "date"),
    "timestamp": ("timestamp", "timestamp_ntz"),
}


@dataclass(frozen=True)
class Field:
    """One column as the dictionary declares it. ``length`` limits text, in code points."""

    name: str
    data_type: str = "text"
    length: int | None = None

    @property
    def is_known(self) -> bool:
        return self.data_type in DATA_TYPES

    @property
    def is_geometry(self) -> bool:
        return self.data_type.endswith("geometry")

    @property
    def kind(self) -> str:
        """Which cell rule reads the field."""
        return DATA_TYPES[self.data_type][0]

    @property
    def stored_type(self) -> str:
        return DATA_TYPES[self.data_type][1]


@dataclass(frozen=True)
class TableRules:
    """How a table's files are read and keyed. The defaults describe an observation table.

    ``unread`` fields are never taken from a file: the load fills them in or leaves them null.
    ``aliases`` pairs a spelling that senders use with the field that it stands for.
    """

    encoding: str = WINDOWS_1252
    key: str = VISIT_KEY
    is_unique: bool = False
    is_child: bool = True
    unread: tuple[str, ...] = (PROJECT_KEY, LOAD_TIME)
    aliases: tuple[tuple[str, str], ...] = ()


TABLE_RULES = {
    HEADER: TableRules(
        is_unique=True,
        is_child=False,
        unread=(GEOMETRY, PROJECT_KEY, LOAD_TIME),
        aliases=(("EcologicalSiteId", "EcologicalSiteID"),),
    ),
    "dataSoilStability": TableRules(encoding=UTF_8),
    INDICATORS: TableRules(is_unique=True),
    "dataHorizontalFlux": TableRules(
        unread=("DateEstablished", PROJECT_KEY, LOAD_TIME)
    ),
    PROJECTS: TableRules(
        key=PROJECT_KEY, is_unique=True, is_child=False, unread=(LOAD_TIME,)
    ),
}


@dataclass(frozen=True)
class Table:
    """A table's fields in dictionary order, with its rules."""

    name: str
    fields: tuple[Field, ...]
    rules: TableRules = TableRules()

    @classmethod
    def standard(cls, name: str, *fields: Field) -> Table:
        """The table under the house rules for its name."""
        return cls(name, fields, TABLE_RULES.get(name, TableRules()))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[Field]:
        """The fields that a file must name; only these are typed and judged."""
        return [field for field in self.fields if field.name not in self.rules.unread]

    @property
    def unknown(self) -> list[Field]:
        """Fields of a type that cannot be read or stored."""
        return [field for field in self.fields if not field.is_known]

    def field(self, name: str) -> Field:
        return self.fields[self.names.index(name)]
