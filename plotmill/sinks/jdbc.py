"""Read and write relational database tables over JDBC.

Each write loads all rows into a staging table in one Spark job, limiting connections so that a large
cluster cannot overload the database. The database then applies the staged rows to the target table by
column name, committing one chunk at a time. As a result, the number of Spark jobs is independent of
the row count, and a retried task never touches the target table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, monotonically_increasing_id
from pyspark.sql.types import LongType, StructField, StructType

from plotmill import storage
from plotmill.operators.cleaning import sanitize_text
from plotmill.sinks.exports import CHUNK_ROWS

URL_SETTING = "spark.plotmill.jdbc.url"

# Maximum number of attempts to write the staging table before the error is raised.
MAX_ATTEMPTS = 3

# Spark types mapped to standard SQL types. Strings have a portable type only when indexed.
_COLUMN_TYPES = {
    "boolean": "BOOLEAN",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_KEY_TEXT_TYPE = "VARCHAR(2000)"
_POINT_TYPE = "geometry(Point, 4326)"

# Derby ignores trailing spaces in comparisons, so its string key constraints are enforced on a
# generated column that appends a sentinel character to the key.
_TWIN, _END_MARK = "_exact", "|"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def with_rid(schema: StructType) -> StructType:
    """Prepend the ``rid`` surrogate key column that ``Database.append`` populates."""
    return StructType([StructField("rid", LongType()), *schema])


@dataclass(frozen=True)
class Constraints:
    """A table's primary ``key``, ``unique`` columns and point geometry columns (``points``).

    ``parent`` defines a foreign key as a (column, referenced table) pair.
    """

    key: str = "rid"
    unique: Sequence[str] = ()
    parent: tuple[str, str] | None = None
    points: Sequence[str] = ()


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor at ``url``. ``connections`` caps the parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url`` or in the session config, falling back to a new embedded one.

        An embedded database is visible only to this process, so a cluster requires an external one.
        """
        if url := url or spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        db_path = storage.qualify_path(
            spark, storage.new_folder_path(spark, "database")
        )
        if not (storage.is_local_mode(spark) and db_path.startswith("file:")):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        # Without this, Derby leaves a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:{db_path.removeprefix('file:')};create=true")

    def table_definition(
        self, table: str, schema: StructType, constraints: Constraints = Constraints()
    ) -> str:
        """Build the CREATE TABLE statement. Points require PostGIS on PostgreSQL and are text elsewhere."""
        indexed_cols = {
            constraints.key,
            *constraints.unique,
            *(constraints.parent or ())[:1],
        }
        constraint_cols = {
            name: _quote_identifier(self._enforced(schema, name))
            for name in schema.names
            if name in indexed_cols
        }
        clauses = [
            self._column_definition(
                column, column.name in indexed_cols, column.name in constraints.points
            )
            for column in schema
        ]
        clauses += [
            f"{constraint_col} GENERATED ALWAYS AS ({_quote_identifier(name)} || '{_END_MARK}')"
            for name, constraint_col in constraint_cols.items()
            if constraint_col != _quote_identifier(name)
        ]
        clauses += [
            f"PRIMARY KEY ({constraint_cols[constraints.key]})",
            *(f"UNIQUE ({constraint_cols[name]})" for name in constraints.unique),
        ]
        if constraints.parent:
            clauses.append(
                f"FOREIGN KEY ({constraint_cols[constraints.parent[0]]}) REFERENCES {_quote_identifier(constraints.parent[1])}"
            )
        return f"CREATE TABLE {_quote_identifier(table)} ({', '.join(clauses)})"

    def create_table(
        self, table: str, schema: StructType, constraints: Constraints = Constraints()
    ) -> bool:
        """Create the table, or add any missing columns if it exists. Return whether it was created."""
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table, None
            )
            existing_cols = set()
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    existing_cols.add(result_set.getString("COLUMN_NAME"))
            if not existing_cols:
                statement.executeUpdate(
                    self.table_definition(table, schema, constraints)
                )
                return True
            for column in (
                column for column in schema if column.name not in existing_cols
            ):
                statement.executeUpdate(
                    f"ALTER TABLE {_quote_identifier(table)} ADD COLUMN {self._column_definition(column)}"
                )
            return False

    def append(
        self,
        table: str,
        df: DataFrame,
        key: str | None = None,
        chunk_rows: int = CHUNK_ROWS,
    ) -> None:
        """Append sanitized rows, committing ``chunk_rows`` at a time. Raise if a chunk fails.

        If ``key`` names a primary key column, rows whose key already exists are skipped. Otherwise,
        rows are assigned the next ``rid`` values and the table is created if it does not exist.
        """
        target = _quote_identifier(table)
        columns = ", ".join(map(_quote_identifier, df.columns))
        if key is None:
            self.create_table(table, with_rid(df.schema))
            next_rid = self._bounds(table, "rid")[1] + 1
        with self._in_transit(table, df, key, chunk_rows) as staging:
            for first, last in staging.chunks:
                source_sql = (
                    f"{columns} FROM {staging.name} WHERE {staging.among(first, last)}"
                )
                if key is None:
                    staging.run(
                        f'INSERT INTO {target} ("rid", {columns}) SELECT "row_no" + ({next_rid - first}), {source_sql}'
                    )
                    next_rid += last - first + 1
                else:
                    not_exists_sql = f"NOT EXISTS (SELECT 1 FROM {target} WHERE {staging.same_key(target)})"
                    staging.run(
                        f"INSERT INTO {target} ({columns}) SELECT {source_sql} AND {not_exists_sql}"
                    )

    def update(
        self, table: str, df: DataFrame, key: str, chunk_rows: int = CHUNK_ROWS
    ) -> None:
        """Update non-key columns in place, matching on primary key, so foreign key references stay valid."""
        target = _quote_identifier(table)
        columns = [_quote_identifier(name) for name in df.columns if name != key]
        with self._in_transit(table, df, key, chunk_rows) as staging:
            lookup_sql = f"FROM {staging.name} WHERE {staging.same_key(target)}"
            assignments = ", ".join(
                f"{column} = (SELECT {column} {lookup_sql})" for column in columns
            )
            for chunk in staging.chunks:
                staging.run(
                    f"UPDATE {target} SET {assignments} WHERE {staging.has_key(*chunk)}"
                )

    def delete(
        self, table: str, keys_df: DataFrame, chunk_rows: int = CHUNK_ROWS
    ) -> None:
        """Delete the rows whose primary key appears in the single-column ``keys_df``."""
        with self._in_transit(
            table, keys_df, keys_df.columns[0], chunk_rows
        ) as staging:
            for chunk in staging.chunks:
                staging.run(
                    f"DELETE FROM {_quote_identifier(table)} WHERE {staging.has_key(*chunk)}"
                )

    def read(self, table: str, partition_col: str = "rid") -> DataFrame:
        """Read the whole table in parallel, range-partitioned on an integer column."""
        lower_bound, upper_bound = self._bounds(table, partition_col)
        df = (
            self.spark.read.format("jdbc")
            .options(**self._settings, url=self.url, dbtable=_quote_identifier(table))
            .options(
                partitionColumn=partition_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
            .load(preferTimestampNTZ=True, fetchsize=CHUNK_ROWS)
        )
        return df.drop(*(name + _TWIN for name in df.columns if self._is_derby))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    @property
    def _settings(self) -> dict[str, str]:
        """JDBC connection properties. PostgreSQL accepts a hex-encoded point as geometry only if sent untyped."""
        return (
            {"stringtype": "unspecified"} if self._is_postgres else {}
        ) | self.properties

    def _enforced(self, schema: StructType, name: str) -> str:
        """Return the column on which constraints for ``name`` are enforced."""
        return (
            name + _TWIN
            if self._is_derby and schema[name].dataType.simpleString() == "string"
            else name
        )

    def _column_definition(
        self, column: StructField, is_indexed: bool = False, is_point: bool = False
    ) -> str:
        if is_point and self._is_postgres:
            return f"{_quote_identifier(column.name)} {_POINT_TYPE}"
        text_type = (
            _KEY_TEXT_TYPE if is_indexed else "CLOB" if self._is_derby else "TEXT"
        )
        return f"{_quote_identifier(column.name)} {(_COLUMN_TYPES | {'string': text_type})[column.dataType.simpleString()]}"

    @contextmanager
    def _in_transit(
        self, table: str, df: DataFrame, key: str | None, chunk_rows: int
    ) -> Iterator[_StagingTable]:
        """Load sanitized rows into a staging table with the column types of ``table``, and drop it on exit."""
        df = sanitize_text(df)
        name = f"transit_{uuid.uuid4().hex}"
        constraint_col = key and self._enforced(df.schema, key)
        if constraint_col != key:
            df = df.withColumn(constraint_col, concat(df[key], lit(_END_MARK)))
        with closing(self._connect()) as connection:
            staging = _StagingTable(
                connection,
                _quote_identifier(name),
                constraint_col and _quote_identifier(constraint_col),
                chunk_rows,
            )
            columns = ", ".join(
                ['CAST(0 AS BIGINT) AS "row_no"', *map(_quote_identifier, df.columns)]
            )
            staging.run(
                f"CREATE TABLE {staging.name} AS SELECT {columns} FROM {_quote_identifier(table)} WITH NO DATA"
            )
            try:
                for i, column in enumerate(filter(None, ['"row_no"', staging.key])):
                    staging.run(
                        f"CREATE UNIQUE INDEX {_quote_identifier(f'{name}_{i}')} ON {staging.name} ({column})"
                    )
                partitioned_df = df.repartition(self.connections)
                sorted_df = (
                    partitioned_df.sortWithinPartitions(
                        partitioned_df[key].asc_nulls_last()
                    )
                    if key
                    else partitioned_df
                )
                self._send(
                    sorted_df.withColumn("row_no", monotonically_increasing_id()),
                    staging,
                )
                yield staging
            finally:
                staging.run(f"DROP TABLE {staging.name}")

    def _send(self, df: DataFrame, staging: _StagingTable) -> None:
        """Write rows to the staging table, clearing it and retrying the whole write on failure.

        A full retry is needed because a task lost just after its commit violates the unique index when rerun.
        """
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            try:
                df.write.option("batchsize", CHUNK_ROWS).jdbc(
                    self.url, staging.name, "append", self._settings
                )
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                staging.run(f"DELETE FROM {staging.name}")

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(self._settings)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    def _bounds(self, table: str, column: str) -> tuple[int, int]:
        with closing(self._connect()) as connection:
            queries = (
                f"SELECT {agg_func}({_quote_identifier(column)}) FROM {_quote_identifier(table)}"
                for agg_func in ("min", "max")
            )
            lower_bound, upper_bound = (
                _fetch_scalar(connection, query) or 0 for query in queries
            )
        return lower_bound, upper_bound


@dataclass(frozen=True)
class _StagingTable:
    """A staging table of rows to apply to a target table. ``row_no`` is consecutive within each Spark partition."""

    connection: object
    name: str
    key: str | None
    chunk_rows: int

    @property
    def chunks(self) -> Iterator[tuple[int, int]]:
        """Yield the first and last ``row_no`` of each chunk."""
        last = -1
        while (first := self._row_no("min", f'"row_no" > {last}')) is not None:
            last = self._row_no("max", self.among(first, first + self.chunk_rows - 1))
            yield first, last

    def run(self, sql: str) -> None:
        """Execute a statement in its own transaction."""
        with closing(self.connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def among(self, first: int, last: int) -> str:
        return f'"row_no" BETWEEN {first} AND {last}'

    def same_key(self, target: str) -> str:
        return f"{self.name}.{self.key} = {target}.{self.key}"

    def has_key(self, first: int, last: int) -> str:
        return f"{self.key} IN (SELECT {self.key} FROM {self.name} WHERE {self.among(first, last)})"

    def _row_no(self, agg_func: str, condition: str) -> int | None:
        return _fetch_scalar(
            self.connection,
            f'SELECT {agg_func}("row_no") FROM {self.name} WHERE {condition}',
        )


def _fetch_scalar(connection, query: str):
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        result_set.next()
        return result_set.getObject(1)
