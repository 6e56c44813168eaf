"""Test reports on small inputs with known results, including edge cases. Malformed files are synthetic."""

from datetime import date, timedelta

from plotmill.plans import (
    file_reports,
    profiles,
    projects,
    quality,
    sketches,
    vegetation,
)
from plotmill.plans.assemble import assemble
from plotmill.sources.dataset import SCHEMAS
from plotmill.sources.staged import GAP, HEADER, HEIGHT, LPI
from plotmill.storage import ScratchSpace
from tests.support import (
    GAP_CSV_HEADER,
    NOON,
    SMALL_DICTIONARY,
    assert_rows_equal,
    build_bbox_ring,
    drop,
    create_df,
    create_polygons_df,
    staged,
)

TABLES = list(SMALL_DICTIONARY.values())


def create_staged_table(spark, table, columns: str, *rows):
    """Create a staged table with only the given space-separated columns populated."""
    return staged(spark, table, [dict(zip(columns.split(), row)) for row in rows])


def test_column_drift(spark):
    folder = {
        "dataGap.csv": b'\xef\xbb\xbf"primarykey",X,X,GapEnd,ProjectKey\r\n',
        "dataSoilStability.txt": "",
    }
    assert_rows_equal(
        file_reports.detect_column_drift(drop(spark, {1: folder}), TABLES).drop(
            "packet_id", "file_name"
        ),
        [
            ("primarykey", "case", "PrimaryKey"),
            ("X", "extra", None),
            *((name, "absent", None) for name in ("Perennials", "PrimaryKey", "Notes")),
        ],
    )


def test_encoding_audit(spark):
    contents = [b"", "é".encode(), b"\xe9", b"\xe9\x81", b"\xed\xa0\x80"]
    files = drop(
        spark,
        {packet: {"dataGap.csv": content} for packet, content in enumerate(contents)},
    )
    assert_rows_equal(
        file_reports.audit_encodings(files, TABLES).drop("file_name", "expected"),
        [
            (0, "ascii", 0, False),
            (1, "utf-8", 2, True),
            (2, "windows-1252", 1, False),
            (3, "unknown", 2, True),
            (4, "windows-1252", 3, False),
        ],
    )


def test_types_are_inferred_per_file(spark):
    csv_text = (
        "PrimaryKey,Notes,gaps,huge,none\n 1 ,3.0,1,9223372036854775808,NA\n+2,x,,1"
    )
    files = drop(
        spark,
        {
            1: {"dataSoilStability.csv": csv_text},
            2: {"dataSoilStability.csv": "PrimaryKey,Notes"},
        },
    )
    inferred_df = file_reports.infer_types(
        files, SMALL_DICTIONARY["dataSoilStability"]
    ).drop("column_name")
    nonempty_file_columns = [
        ("bigint", 0),
        ("string", 0),
        ("double", 1),
        ("double", 0),
        ("double", 2),
    ]
    expected = [
        (1, position, *column)
        for position, column in enumerate(nonempty_file_columns, 1)
    ]
    assert_rows_equal(
        inferred_df, [*expected, (2, 1, "string", 0), (2, 2, "string", 0)]
    )


def test_every_packet_has_an_outcome_for_every_table(spark):
    contents = {1: GAP_CSV_HEADER + "a,1\na,1.0\n,2", 2: GAP_CSV_HEADER + "a,x", 3: ""}
    files = drop(
        spark,
        {packet: {"dataGap.csv": text} for packet, text in contents.items()}
        | {4: {"notes": ""}},
    )
    assembly = assemble(files, [SMALL_DICTIONARY["dataGap"]], ScratchSpace(spark))
    report = file_reports.nonempty_tables(files, assembly).drop("table_name")
    assert_rows_equal(
        report, [(1, "ok", 2), (2, "empty", 0), (3, "unreadable", 0), (4, "absent", 0)]
    )


def test_load_latency_uses_first_load_at_or_after_file_arrival(spark, many_tasks):
    files = drop(spark, {packet: {"dataGap.csv": ""} for packet in range(1, 6)})
    entries = [
        (1, 0, "loaded"),
        (1, 9, "loaded"),
        (2, -1, "loaded"),
        (3, 1, "failed"),
        *[(4, 5.9, "loaded")] * 2,
    ]
    log = create_df(
        spark,
        SCHEMAS["ingest_log"],
        [
            (packet, "dataGap", NOON + timedelta(seconds=delay), status, None)
            for packet, delay, status in entries
        ],
    )
    assert_rows_equal(
        file_reports.summarize_load_latency(files, ["dataGap"], log),
        [("dataGap", date(2023, 5, 1), 5, 2, 2.5, 5)],
    )
    pending_files = file_reports.find_files_to_load(files, ["dataGap"], log).select(
        "packet_id", "need"
    )
    assert_rows_equal(pending_files, [(2, "changed"), (3, "unfinished"), (5, "new")])


def test_cover_counts_distinct_pins_from_latest_packet(spark):
    hits = [
        ("1", "TopCanopy", "A"),
        ("1.0", "Lower1", "A"),
        ("1", "Lower2", "B"),
        ("1", "SoilSurface", "S"),
    ]
    hits += [
        ("2", "TopCanopy", "None"),
        ("2", "SoilSurface", "S"),
        ("3", "TopCanopy", "C"),
        ("4", "Lower3", "C"),
    ]
    lpi = create_staged_table(
        spark,
        LPI,
        "packet_id primarykey reckey pointnbr layer code",
        *((2, "a", "r", *hit) for hit in [*hits, ("?", "TopCanopy", "D")]),
        (1, "a", "r", "9", "TopCanopy", "OLD"),
        (1, "resent without pins", "r", "1", "TopCanopy", "A"),
        (2, "resent without pins"),
    ).typed()
    assert_rows_equal(vegetation.plot_cover(lpi), [("a", 2, 4, 75.0, 25.0)])
    assert_rows_equal(
        vegetation.species_cover(lpi),
        [("a", "C", 2, 50.0, 1), ("a", "A", 1, 25.0, 2), ("a", "B", 1, 25.0, 2)],
    )


def test_adjacent_or_duplicate_gaps_are_not_flagged_as_overlaps(spark, many_tasks):
    faults = {
        (0, 10): None,
        (10, 20): None,
        (30, 5): "backwards",
        (40, 90): "overlap",
        (50, 60): "overlap",
    }
    faults |= {(70, 80): "overlap", (95, 101): "off_line"}
    rows = [
        ("a", "r", "C", "1", str(start), str(end)) for start, end in [*faults, (0, 10)]
    ]
    gaps = create_staged_table(
        spark, GAP, "primarykey reckey rectype linelengthamount gapstart gapend", *rows
    )
    invalid_gaps = vegetation.find_invalid_gaps(gaps.typed()).select(
        "gapstart", "gapend", "fault"
    )
    assert_rows_equal(
        invalid_gaps, [(*gap, fault) for gap, fault in faults.items() if fault]
    )


def test_rollup_distinguishes_nulls_from_subtotals_and_always_includes_grand_total(
    spark,
):
    unnamed_regions = create_polygons_df(
        spark, [(1, "ecoregion", None, [build_bbox_ring(0, 0, 2, 2)])]
    )
    schema = "totalfoliarcover double, baresoilcover double, x double, y double"
    visits = create_df(
        spark, schema, [(10, None, 1, 1), (20, None, 1, 1), (99, 99, 5, 5)]
    )
    null_names = [None] * 4
    assert_rows_equal(
        vegetation.rollup_cover_by_ecoregion(visits, unnamed_regions),
        [(depth, *null_names, 2, 15.0, None) for depth in range(5)],
    )
    assert_rows_equal(
        vegetation.rollup_cover_by_ecoregion(visits.limit(0), unnamed_regions),
        [(0, *null_names, 0, None, None)],
    )


def test_packet_grouping_ignores_missing_keys(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (3, "b"),
        (3, "NA"),
        (4, "NA"),
        (5, "A"),
    ]
    groups = projects.group_packets_by_shared_keys(
        create_staged_table(spark, HEADER, "packet_id primarykey", *rows).keys()
    )
    assert_rows_equal(
        groups, [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 1)]
    )


def test_key_suggestions_count_ties(spark):
    header = create_staged_table(
        spark, HEADER, "primarykey", ["PLOT-2"], ["PLOT-1"], ["PLOT-1"], [None]
    )
    gaps = create_staged_table(
        spark,
        GAP,
        "primarykey",
        [" plot-1"],
        ["PLOT-3"],
        ["PLOT-2"],
        ["elsewhere"],
        ["NA"],
    )
    assert_rows_equal(
        quality.suggest_keys([gaps], header).drop("packet_id"),
        [
            (" plot-1", "PLOT-1", 0, 1),
            ("PLOT-3", "PLOT-1", 1, 2),
            ("elsewhere", None, None, 0),
        ],
    )


def test_profile_counts_distinct_parsed_values_and_includes_empty_tables(spark):
    heights = create_staged_table(
        spark,
        HEIGHT,
        "height",
        ["3"],
        [" 3.0"],
        ["0"],
        ["-0.0"],
        ["tall!"],
        ["#N/A N/A"],
        [None],
    )
    profile = profiles.profile_columns([heights, staged(spark, GAP, [])]).where(
        "column_name IN ('height', 'gapend')"
    )
    expected = [
        ("dataHeight", "height", 7, 2, 1, 2, 0.0, 3.0, 5),
        ("dataGap", "gapend", 0, 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(profile, expected)


def test_stored_sketches_merge_across_batches(spark, warehouse):
    packet_rows = [
        (1, NOON, None),
        (2, NOON, None),
        (3, NOON + timedelta(days=31), None),
    ]
    packets = create_df(spark, SCHEMAS["staged_packets"], packet_rows)
    for batch in (
        [(1, "a"), (1, "a"), (1, "b"), (1, "NA")],
        [(2, "b"), (3, "a"), (3, "c"), (4, "unlisted")],
    ):
        header = create_staged_table(spark, HEADER, "packet_id primarykey", *batch)
        warehouse.append(
            sketches.KEY_SKETCHES,
            sketches.build_monthly_key_sketches([header], packets),
        )
    estimates = sketches.estimate_distinct_keys_by_month(
        warehouse.read(sketches.KEY_SKETCHES)
    ).drop("table_name")
    assert_rows_equal(
        estimates, [(date(2023, 5, 1), 4, 2, 2), (date(2023, 6, 1), 2, 2, 3)]
    )


def test_finds_frequent_species_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'COMMON' WHEN id % 130 = 1 THEN 'SCARCE' ELSE string(id) END"
    lpi = spark.range(200_000).selectExpr(
        "'TopCanopy' AS layer", f"{code_expr} AS code"
    )
    [(species, estimate, total)] = sketches.find_frequent_species(lpi).collect()
    assert (species, total) == ("COMMON", 200_000) and abs(
        estimate - 2_000
    ) <= 0.002 * total
