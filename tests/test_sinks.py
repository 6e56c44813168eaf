"""Test the warehouse, JDBC and text export sinks."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from plotmill.sinks.jdbc import Constraints, Database, with_rid
from plotmill.sinks.warehouse import Warehouse, cluster_by_key
from plotmill.storage import ScratchSpace, list_paths, get_shared_folder
from tests.support import assert_rows_equal, create_df


def create_key_value_df(spark, *rows):
    return create_df(spark, "Key string, n int", rows)


def assert_table_rows(warehouse, table, expected):
    """Assert that both the Warehouse API and the Spark catalog return the expected rows."""
    assert_rows_equal(warehouse.read(table), expected)
    assert_rows_equal(
        warehouse.spark.table(warehouse.name_of(table)).drop("load_id", "part_no"),
        expected,
    )


def test_append_matches_columns_by_name_and_overwrites_same_load_id(spark, warehouse):
    warehouse.append("myTable", create_key_value_df(spark, ("a", 1)))
    warehouse.append("myTable", create_key_value_df(spark, ("lost", 0)), load_id=5)
    warehouse.append(
        "myTable", create_key_value_df(spark, ("b", 2)).select("N", "key"), load_id=5
    )
    assert_table_rows(warehouse, "myTable", [("a", 1), ("b", 2)])
    column_metadata = warehouse.columns(["myTable", "absent"])
    assert_rows_equal(
        column_metadata,
        [("myTable", 1, "Key", "string", None), ("myTable", 2, "n", "int", None)],
    )
    with pytest.raises(ValueError, match="no column named other"):
        warehouse.append("myTable", create_df(spark, "other int", [(1,)]))


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    for rows in ([("a", 1), (None, 1)], [("b", 1)], [("c", 1)]):
        warehouse.append("t", create_key_value_df(spark, *rows))
    partition_paths = [warehouse.folder_of("t", part) for part in warehouse.parts("t")]
    snapshot = warehouse.read("t")
    warehouse.merge(
        "t",
        create_key_value_df(spark, ("a", 2)),
        stale=create_df(spark, "Key string", ["a", "a", "b"]),
    )
    assert_table_rows(warehouse, "t", [("a", 2), (None, 1), ("c", 1)])
    assert warehouse.superseded("t") == partition_paths[:2]
    assert snapshot.count() == 4


def test_single_key_merge_rewrites_only_one_file(spark, warehouse, many_tasks):
    warehouse.append(
        "t",
        cluster_by_key(
            spark.range(40_000).selectExpr("string(id % 400) AS Key", "1 AS n"), "Key"
        ),
    )
    files_before = set(warehouse.read("t").inputFiles())
    warehouse.merge(
        "t",
        create_key_value_df(spark, ("7", 5)),
        stale=create_df(spark, "Key string", ["7"]),
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(warehouse.read("t").inputFiles())) == 1
    )
    assert_rows_equal(
        spark.table(warehouse.name_of("t")).selectExpr("count(*)", "sum(n)"),
        [(39_901, 39_905)],
    )


def test_compaction_deletes_only_files_from_current_run(spark, warehouse):
    def append_batch(target, start_rid):
        target.append(
            "t",
            spark.range(start_rid, start_rid + 4, 1, 2).selectExpr(
                "id AS rid", "id % 3 AS packet_id"
            ),
        )

    append_batch(warehouse, 1)
    previous_run_paths = [
        warehouse.folder_of("t", part) for part in warehouse.parts("t")
    ]
    reopened = Warehouse(spark, warehouse.database)
    append_batch(reopened, 5)
    assert reopened.compact("t") and not reopened.compact("t")
    assert (
        len(reopened.read("t").inputFiles()) == 1
        and reopened.superseded("t") == previous_run_paths
    )
    append_batch(reopened, reopened.last_rid("t") + 1)
    assert_table_rows(warehouse, "t", [(n, n % 3) for n in range(1, 13)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.append("t", create_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS Key", "IF(id = 3, raise_error('lost'), 1) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.merge("t", failing_df, failing_df.select("Key"))
    assert_table_rows(warehouse, "t", [("a", 1)])
    warehouse.replace("t", create_key_value_df(spark, ("b", 2)))
    assert_table_rows(warehouse, "t", [("b", 2)])


def test_unpublished_write_is_recovered_on_reopen(spark, warehouse, monkeypatch):
    warehouse.append("t", create_key_value_df(spark, ("a", 1)))
    monkeypatch.setattr(warehouse, "_publish", lambda *_, **__: None)
    warehouse.merge(
        "t", create_key_value_df(spark, ("b", 2)), create_df(spark, "Key string", ["a"])
    )
    assert_table_rows(Warehouse(spark, warehouse.database), "t", [("b", 2)])


def test_empty_catalog_recovers_tables_with_evolved_schema(spark, warehouse):
    warehouse.append("t", create_key_value_df(spark, ("a", 1)))
    evolved_df = create_df(spark, "day date, Key string", [(date(1492, 10, 12), "b")])
    assert warehouse.add_columns("t", evolved_df.schema) == ["day"]
    assert warehouse.add_columns("t", evolved_df.schema) == []
    warehouse.append("t", evolved_df.repartition(5))
    reopened = Warehouse(
        spark.newSession(), f"{warehouse.database}_again", warehouse.location
    )
    assert_rows_equal(
        reopened.columns(["t"]).select("column_name"), [("Key",), ("n",), ("day",)]
    )
    assert_table_rows(reopened, "t", [("a", 1, None), ("b", None, date(1492, 10, 12))])


def test_save_new_does_not_overwrite_existing_table(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.save_new(
            "t", spark.range(1).selectExpr("int(raise_error('lost')) AS n")
        )
    warehouse.save_new("t", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        warehouse.save_new("t", create_key_value_df(spark, ("b", 2)))
    assert_table_rows(warehouse, "t", [("a", 1)])


def test_scratch_removes_its_own_folder_only(spark):
    other_scratch_df = ScratchSpace(spark).keep(spark.range(3))
    paths_before = list_paths(spark, f"{get_shared_folder(spark)}/*")
    with ScratchSpace(spark) as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
    assert list_paths(spark, f"{get_shared_folder(spark)}/*") == paths_before
    assert other_scratch_df.count() == 3


def test_jdbc_append_matches_columns_by_name_and_continues_id_sequence(spark):
    database = Database.configured(spark)
    timestamp = datetime(2024, 1, 1)
    rows = [("a\tb", timestamp, n) for n in range(25)] + [(None,) * 3]
    df = create_df(spark, "note string, at timestamp_ntz, n smallint", rows)
    assert database.create_table(
        "myRows", with_rid(df.select("n", "at", "note").schema)
    )
    database.append("myRows", df, chunk_rows=2)
    database.append("myRows", df)
    loaded_df = database.read("myRows")
    assert_rows_equal(
        loaded_df.drop("rid"),
        2 * ([(n, timestamp, "ab") for n in range(25)] + [(None,) * 3]),
    )
    assert_rows_equal(loaded_df.select("rid"), zip(range(1, 53)))


def test_retried_append_does_not_duplicate_committed_rows(spark):
    database = Database.configured(spark)
    df = spark.range(1, 40).toDF("rid")
    database.create_table("t", df.schema)
    database.append("t", df.where("rid < 3"), key="rid")
    database.append("t", df, key="rid")
    assert_rows_equal(database.read("t"), zip(range(1, 40)))


def test_constraint_violation_fails_job_and_preserves_committed_chunks(spark):
    database = replace(Database.configured(spark), connections=1)
    df = create_df(spark, "rid bigint, n int", enumerate([1, 2, 3, 4, 5, 1, 7], 1))
    database.create_table("t", df.schema, Constraints(unique=["n"]))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append("t", df, key="rid", chunk_rows=2)
    assert_rows_equal(database.read("t").select("rid"), zip([1, 2, 3, 4]))


def test_job_count_is_independent_of_row_count(spark):
    database = Database.configured(spark)
    sc = spark.sparkContext
    job_counts = []
    for n_rows in (5, 500):
        sc.setJobGroup(f"append {n_rows}", "")
        database.append("t", spark.range(n_rows), chunk_rows=5)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"append {n_rows}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1] and database.read("t").count() == 505


def test_postgres_ddl_includes_geometry_columns_and_constraints(spark):
    schema = create_df(
        spark, "rid bigint, Key string, shape string, Notes string, w float", []
    ).schema
    constraints = Constraints(
        unique=["Key"], parent=("Key", "visits"), points=["shape"]
    )
    assert Database(spark, "jdbc:postgresql://db.invalid/plots").table_definition(
        "t", schema, constraints
    ) == (
        'CREATE TABLE "t" ("rid" BIGINT, "Key" VARCHAR(2000), "shape" geometry(Point, 4326), "Notes" TEXT, "w" REAL, '
        'PRIMARY KEY ("rid"), UNIQUE ("Key"), FOREIGN KEY ("Key") REFERENCES "visits")'
    )
