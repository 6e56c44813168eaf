"""Check that physical query plans scale to large inputs."""

import re

import pytest

from plotmill.queries.catalog import QUERIES
from plotmill.sources.csv_files import read_table_blocks
from plotmill.sources.drop_folder import read_folders
from plotmill.storage import checkpoint, list_paths, get_shared_folder
from tests.support import SMALL_DICTIONARY


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "loadable_observations",
        "point_in_polygon",
        "nearest_region",
        "landcover_by_region",
        "raster_sample",
        "orphan_key_suggestions",
        "species_cover",
        "review_sample",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|MapIn", plan
    )


def test_observations_are_shuffled_once_and_auxiliary_scans_prune_columns(
    spark, data_dir
):
    plan = get_executed_plan(QUERIES["loadable_observations"](spark, data_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*linekey", plan)) == 1
    assert "ReadSchema: struct<packet_id:bigint,chkbox:string>" in plan
    assert "ReadSchema: struct<packet_id:bigint,primarykey:string>" in plan


def test_plot_cover_scans_table_once(spark, data_dir):
    plan = get_executed_plan(QUERIES["plot_cover"](spark, data_dir))
    assert plan.count("FileScan") == 1 and "observer" not in plan


def test_unrelated_files_are_not_opened(spark, tmp_path):
    (tmp_path / "1").mkdir()
    for name in ("dataGap.csv", "video.mp4"):
        (tmp_path / "1" / name).write_text("x")
    files = checkpoint(read_folders(spark, str(tmp_path)))
    (tmp_path / "1" / "video.mp4").unlink()
    assert [
        row.file_name
        for row in read_table_blocks(files, [SMALL_DICTIONARY["dataGap"]]).collect()
    ] == ["dataGap.csv"]


def test_type_inference_uses_python_only_to_split_files(spark, data_dir):
    plan = get_executed_plan(QUERIES["infer_csv_types"](spark, data_dir))
    assert re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|MapIn", plan
    ) == ["MapIn"]


@pytest.mark.parametrize("name", ["nonempty_report", "assemble_header"])
def test_query_cleans_up_scratch_files(spark, samples, name):
    paths_before = list_paths(spark, f"{get_shared_folder(spark)}/scratch-*")
    result = QUERIES[name](spark, str(samples / "sf0.001"))
    assert (
        list_paths(spark, f"{get_shared_folder(spark)}/scratch-*") == paths_before
        and result.count() > 0
    )
