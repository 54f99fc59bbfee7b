"""The airport master, location files and time zones. The broken lines are made up."""

from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from zoneinfo import ZoneInfo

from blocktime import schemas
from blocktime.jobs.locations import read_locations
from blocktime.operators import airports
from blocktime.operators.zone_rules import zone_offset_periods
from blocktime.operators.zones import with_zone_names
from blocktime.sources.files import read_lines, write_locations
from tests.builders import make_lines_df, collect_records, values
from tests.comparison import assert_same_rows


def airport_csv_line(
    seq_id, name="Field", country="United States", lat="40.5", lon="-90.25", fields=32
) -> str:
    values_by_index = {0: seq_id, 3: name, 7: country, 21: lat, 26: lon}
    return ",".join(str(values_by_index.get(index, "")) for index in range(fields))


def test_master_lines_are_filtered_and_parsed(spark):
    included_lines = [
        airport_csv_line(1),
        airport_csv_line(2, name='"One, ""Two"", Three, Four"'),
        airport_csv_line(3, name="United States Border Strip", country="Canada"),
        airport_csv_line(" 4 ", lat=" 40.5 ", fields=27),
        airport_csv_line(5, fields=40),
    ]
    excluded_lines = [
        airport_csv_line("AIRPORT_SEQ_ID"),
        airport_csv_line(6, country="united states"),
        airport_csv_line(7, lat=""),
        airport_csv_line(8, lon="NaN"),
        airport_csv_line(9, fields=22),
        airport_csv_line("T10"),
        "",
    ]
    result_df = airports.airport_positions(
        make_lines_df(spark, included_lines + excluded_lines)
    )
    assert sorted(values(result_df, *result_df.columns)) == [
        (seq_id, 40.5, -90.25) for seq_id in range(1, 6)
    ]


def test_country_filter_is_configurable(spark):
    master_df = make_lines_df(
        spark, [airport_csv_line(1), airport_csv_line(2, country="Canada")]
    )
    assert values(
        airports.airport_positions(master_df, "Canada"), "airport_seq_id"
    ) == [2]


def test_deduplicates_airport_ids_by_max_coordinates(spark):
    master_df = make_lines_df(
        spark,
        [
            airport_csv_line(1, lat=lat, lon=lon)
            for lat, lon in ((9, 5), (200, 2), (200, 1))
        ],
    )
    assert values(airports.airport_positions(master_df), "latitude", "longitude") == [
        (200.0, 2.0)
    ]


def test_location_lines_are_parsed_and_deduplicated(spark):
    valid = [
        '1,1.5,2,"A/B"',
        "2,1,2,None",
        "3,1,2,",
        '4,1,2,""',
        "5, 1 , 2 ,a/b,more",
        "6,1,2,,more",
    ]
    valid += ["7,1,2,", "7,1,2,Z"]
    invalid = ["8,1,2", "9,1", "", "id,latitude,longitude,zone", "10,north,2,A/B"]
    zones = dict(
        values(
            airports.parse_locations(make_lines_df(spark, valid + invalid)),
            "airport_seq_id",
            "timezone",
        )
    )
    assert zones == {1: "A/B", 2: None, 3: None, 4: None, 5: "a/b", 6: None, 7: "Z"}


def test_location_parser_handles_unclosed_quotes_and_infinite_coordinates(spark):
    lines = [
        '1,2,3,"America/Chicago',
        '2,2,"3',
        "3,1e400,3,America/Chicago",
        "4,2,3,more",
    ]
    result_df = airports.parse_locations(make_lines_df(spark, lines))
    assert sorted(values(result_df, "airport_seq_id", "timezone")) == [
        (1, "America/Chicago"),
        (4, "more"),
    ]


def test_location_file_round_trips(spark, tmp_path):
    rows = [(1, 0.00027778, -100.29972222, None), (2, 1.0, 2.0, ' a "b", c')]
    locations_df = spark.createDataFrame(rows, schemas.ddl(schemas.AIRPORT_LOCATION))
    write_locations(locations_df, str(tmp_path))
    assert "1,2.7778E-4,-100.29972222," in values(
        read_lines(spark, str(tmp_path)), "line_text"
    )
    assert_same_rows(read_locations(spark, str(tmp_path)), locations_df)


def bounding_box(west, south, east, north) -> list[tuple[float, float]]:
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [(float(lon), float(lat)) for lon, lat in corners]


def test_zone_lookup_handles_holes_boundaries_overlaps_and_antimeridian(spark):
    polygons = [
        (7, "West", [bounding_box(0, 0, 10, 10), bounding_box(2, 2, 6, 6)]),
        (8, "East", [bounding_box(10, 0, 20, 10)]),
        (9, "Enclave", [bounding_box(3, 3, 4, 4)]),
        (1, "Overlap", [bounding_box(15, 5, 25, 15)]),
        (2, "Dateline", [bounding_box(170, 0, 180, 10)]),
        (3, "Dateline", [bounding_box(-180, 0, -170, 10)]),
        (4, "Nothing", [[]]),
    ]
    expected = {
        (1, 1): "West",
        (5, 5): None,
        (3.5, 3.5): "Enclave",
        (2, 3): None,
        (6, 3): "West",
        (10, 5): "East",
        (0, 0): "West",
        (5, 10): None,
        (16, 6): "Overlap",
        (175, 5): "Dateline",
        (-175, 5): "Dateline",
        (-1e9, 5): None,
        (5, 1e300): None,
    }
    points_df = spark.createDataFrame(
        [tuple(map(float, point)) for point in expected], ["longitude", "latitude"]
    )
    result_df = with_zone_names(
        points_df, spark.createDataFrame(polygons, schemas.ddl(schemas.ZONE_POLYGON))
    )
    assert {
        (lon, lat): zone for lon, lat, zone in values(result_df, *result_df.columns)
    } == expected


def test_zone_lookup_matches_exact_ray_casting(medium):
    polygons = collect_records(medium.read("zone_polygons").orderBy("polygon_id"))

    def contains(polygon, lon, lat) -> bool:
        crossings = 0
        for a, b in (edge for ring in polygon["rings"] for edge in pairwise(ring)):
            if (a["lat"] > lat) != (b["lat"] > lat):
                x, y, ax, ay, bx, by = map(
                    Fraction, (lon, lat, a["lon"], a["lat"], b["lon"], b["lat"])
                )
                crossings += x < ax + (y - ay) * (bx - ax) / (by - ay)
        return crossings % 2 == 1

    locations_df = airports.airport_locations(
        medium.read("airport_lines"), medium.read("zone_polygons")
    )
    for lon, lat, zone in set(
        values(locations_df, "longitude", "latitude", "timezone")
    ):
        assert zone == next(
            (
                polygon["zone_name"]
                for polygon in polygons
                if contains(polygon, lon, lat)
            ),
            None,
        )


def test_offset_periods_match_time_zone_database(spark):
    valid_zones = ["America/Chicago", "America/Phoenix", "America/Metlakatla"]
    zones_df = make_lines_df(
        spark, [*valid_zones, "AMERICA/CHICAGO", "Not/AZone", None]
    ).toDF("zone_name")
    periods = collect_records(
        zone_offset_periods(zones_df, date(2015, 1, 1), date(2016, 1, 1))
    )
    assert {period["zone_name"] for period in periods} == {
        name.lower() for name in valid_zones
    }
    assert sum(period["zone_name"] == "america/chicago" for period in periods) == 3
    for name in valid_zones:
        for days in range(365):
            midnight = datetime(2015, 1, 1, tzinfo=ZoneInfo(name)) + timedelta(days)
            (period,) = (
                period
                for period in periods
                if period["zone_name"] == name.lower()
                and period["valid_from"] <= midnight.date() < period["valid_to"]
            )
            assert period["utc_offset"] == midnight.utcoffset().total_seconds()
            assert period["dst_offset"] == midnight.dst().total_seconds()
