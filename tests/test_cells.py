"""Tests for scalar expressions: type casting, checkbox parsing, text cleaning and point geometry."""

import math
import random
import struct
from datetime import date, datetime, timedelta, timezone

import pytest

from plotmill.functions import cells, text, wkb
from plotmill.model import Field
from plotmill.operators.cleaning import with_load_time, cast_rows
from plotmill.operators.points import relabel_srid, with_stored_point
from tests import plain
from tests.support import assert_rows_equal, create_df


def evaluate_expression(
    spark, expression: str, values, data_type: str = "string"
) -> list:
    df = create_df(spark, f"cell {data_type}", zip(values))
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        ("text", {" NA": " NA", "none": "none", " ": " "}, []),
        ("smallint", {"32767": 32767, "-32768.0": -32768}, ["32768"]),
        (
            "int",
            {"3": 3, " +3.00 ": 3, "007": 7},
            ["3.5", "1e2", "12a", "\t3", "3\n", "٣", "2147483648"],
        ),
        ("bigint", {"9007199254740993.0": 9007199254740993}, ["9223372036854775808"]),
        (
            "number",
            {".5": 0.5, "5.": 5.0, " -1.5E2 ": -150.0},
            ["12,5", "1e999", "Infinity", "1d", "0x10", "."],
        ),
        (
            "date",
            {
                "2020-02-29": date(2020, 2, 29),
                " 9/6/2022 ": date(2022, 9, 6),
                "2022-09-16T23:59:59": date(2022, 9, 16),
            },
            [
                "2/30/2021",
                "13/1/2021",
                "2021",
                "44197",
                "2021-1-5",
                "0000-01-01",
                "2021-01-05 24:00:00",
                "soon",
            ],
        ),
        (
            "timestamp",
            {
                "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
                "1/2/2023": datetime(2023, 1, 2),
            },
            [],
        ),
    ],
)
def test_cells_are_cast_strictly(spark, kind, good, bad):
    expected = good | dict.fromkeys([*bad, *cells.MISSING_TOKENS, None])
    assert evaluate_expression(
        spark, cells.as_typed_value("cell", kind), expected
    ) == list(expected.values())


def test_casting_and_validation_match_reference_on_random_cells(spark):
    rng = random.Random(1)
    tokens = [
        "0",
        "1",
        "12",
        "2021",
        "-",
        "-02",
        "-30",
        "/",
        "/2",
        "/2020",
        ".",
        "e",
        " ",
    ]
    tokens += ["NA", "Y", "N", "TRUE", "FALSE"]
    raw_rows = [
        (rng.randrange(400), "".join(rng.choices(tokens, k=rng.randint(1, 3))))
        for _ in range(6000)
    ]
    types = ["smallint", "numeric", "date", "bit"]
    raw_df = create_df(spark, "packet_id bigint, cell string", raw_rows).selectExpr(
        "*", *(f"cell AS {name}" for name in types)
    )
    typed_df = cast_rows(raw_df.repartition(2), [Field(name, name) for name in types])
    cells_by_packet = {
        packet_id: {
            cell for row_packet_id, cell in raw_rows if row_packet_id == packet_id
        }
        for packet_id in range(400)
    }
    expected = []
    for packet_id, cell in raw_rows:
        values = [plain.typed(cell, name, cells_by_packet[packet_id]) for name in types]
        expected.append(
            (packet_id, cell, *values, plain.is_missing(cell) or None not in values)
        )
    assert_rows_equal(
        typed_df.select("packet_id", "cell", *types, "is_sound"), expected
    )


def test_checkbox_encoding_is_inferred_per_packet(spark):
    packets = [
        {"TRUE": 1, "FALSE": 0, "0": 0, "10": 0, "NA": None},
        {"Y": 1, "N": 0, "YES": 1, "NY": 1, "UNKNOWN": 0, "N/A": None, "1.0": None},
        {"TRUE": 1, "Y": None, "true": None},
        {"YES": None, "NO": None},
        {"1": 1, "0": 0, "10": None, None: None},
    ]
    expected = [
        (packet_id, *entry)
        for packet_id, mapping in enumerate(packets)
        for entry in mapping.items()
    ]
    raw_df = create_df(
        spark, "packet_id bigint, box string", [row[:2] for row in expected]
    )
    assert_rows_equal(
        cast_rows(raw_df, [Field("box", "bit")]).select("packet_id", "box_raw", "box"),
        expected,
    )


@pytest.mark.parametrize(
    "rule, given, expected",
    [
        (text.strip_control, 'a\\b\n\r\tc "d"', 'abc "d"'),
        (text.clean_name, "\tdata\xa0Gap\u2003 ", "dataGap"),
        (text.trim_whitespace, "\xa0data\xa0Gap\n", "data\xa0Gap"),
        (text.ascii_lower, "WOODÉ", "woodÉ"),
        (text.ascii_upper, "straße", "STRAßE"),
    ],
)
def test_text_cleaning(spark, rule, given, expected):
    assert evaluate_expression(spark, rule("cell"), [given, expected, None]) == [
        expected,
        expected,
        None,
    ]


def test_literals_and_identifiers_escape_special_characters(spark):
    special_text = "it's `a` \\n ${spark.app.name}\n"
    row = spark.sql(
        f"SELECT {text.literal(special_text)} AS {text.quoted('a.`b` c')}"
    ).first()
    assert row.asDict() == {"a.`b` c": special_text}


def test_load_time_is_utc_and_overwrites_column_case_insensitively(spark):
    load_time = datetime(2024, 1, 1, 2, 0, 0, 999, timezone(timedelta(hours=2)))
    result_df = with_load_time(
        create_df(spark, "DateLoadedInDB string", [("old",)]), load_time
    )
    assert result_df.first().asDict() == {"DateLoadedInDb": datetime(2024, 1, 1)}


def test_double_hex_round_trip_is_lossless(spark):
    rng = random.Random(2)
    edge_cases = [0.0, -0.0, 5e-324, 1.7976931348623157e308, -106.5]
    powers = [
        math.nextafter(2.0**exponent, toward)
        for exponent in range(-1070, 1023, 7)
        for toward in (0, 2.0**exponent, math.inf)
    ]
    values = [
        *edge_cases,
        *powers,
        *filter(math.isfinite, struct.unpack("2000d", rng.randbytes(16000))),
    ]
    hex_values = [struct.pack(">d", value).hex().upper() for value in values]
    assert (
        evaluate_expression(spark, wkb.double_to_hex("cell"), values, "double")
        == hex_values
    )
    decoded = evaluate_expression(
        spark, wkb.bits_to_double(wkb.hex_to_bits("cell")), hex_values
    )
    assert list(map(repr, decoded)) == list(map(repr, values))


def test_only_well_formed_finite_points_are_decoded_and_assigned_srid(spark):
    points = {
        struct.pack("<BIdd", 1, 1, -106.5, 32.25).hex(): (None, -106.5, 32.25),
        struct.pack(">BIidd", 0, 0x20000001, 4269, 1, 2)
        .hex()
        .upper(): (4269, 1.0, 2.0),
        struct.pack("<BIidd", 1, 0x20000001, -1, 1, 2).hex(): (-1, 1.0, 2.0),
    }
    invalid_points = [
        struct.pack("<BIidd", 1, 0x20000001, 4269, 1, math.nan).hex(),
        struct.pack("<BIdd", 1, 2, 1, 2).hex(),
        struct.pack("<BId", 1, 1, 1).hex(),
        "POINT EMPTY",
        None,
    ]
    points |= dict.fromkeys(invalid_points, (None, None, None))
    points_df = create_df(
        spark, "given string, wkb_geometry string", zip(points, points)
    )
    assert_rows_equal(
        with_stored_point(points_df).select("given", "srid", "x", "y"),
        [(key, *points[key]) for key in points],
    )

    relabelled_df = with_stored_point(relabel_srid(relabel_srid(points_df))).select(
        "given", "srid", "x", "y"
    )
    assert_rows_equal(
        relabelled_df, [(key, x and 4326, x, y) for key, (_, x, y) in points.items()]
    )
