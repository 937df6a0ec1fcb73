"""Station readings, positions, series and grids over two made-up frames whose stations change places."""

from datetime import datetime

import pytest

from archspark.operators import stations

from tests.conftest import rows

NAN = float("nan")
EARLY, LATE = datetime(2020, 1, 1), datetime(2020, 1, 1, 0, 1)


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame([
        ("s", EARLY, ["A", "B"], [10.0, 50.0], [0.0, 5.0], [1.0, NAN], [2.0, 3.0], [4.0, 5.0]),
        ("s", LATE, ["B", "A", ""], [50.0, 10.0, 60.0], [5.0, 0.0, 7.0], [7.0, 8.0, 9.0], [1.0, 6.0, 1.0], [0.0, 0.0, 0.0]),
    ], "source string, time timestamp_ntz, ids array<string>, lat array<double>, lon array<double>, "
       "north array<double>, east array<double>, vertical array<double>")


def test_readings_have_one_row_per_id(frames):
    assert rows(stations.station_readings(frames), "time", "pos", "station_id", "north") == [
        (EARLY, 0, "A", 1.0), (EARLY, 1, "B", None), (LATE, 0, "B", 7.0), (LATE, 1, "A", 8.0), (LATE, 2, None, 9.0)]
    assert rows(stations.station_readings(frames, (55, 65, 0, 10)), "pos", "lat") == [(2, 60.0)]


def test_stations_come_from_the_first_frame(frames):
    assert rows(stations.list_stations(frames), "pos", "station_id", "lat", "lon") == [(0, "A", 10.0, 0.0), (1, "B", 50.0, 5.0)]
    assert rows(stations.stations_in_box(frames, (40, 70, 0, 10))) == [("s", 1, "B")]
    assert rows(stations.station_positions(frames, ["B", "C"])) == [("s", "B", 1), ("s", "C", None)]


def test_series_by_first_position_or_by_id(frames):
    series = lambda **kw: rows(stations.station_series(frames, "B", ["north"], **kw), "time", "north", "east")
    assert series() == [(EARLY, None, None), (LATE, 8.0, None)]
    assert series(align="id") == [(EARLY, None, None), (LATE, 7.0, None)]
    assert series(box=(0, 20, 0, 10)) == []


def test_selected_positions_and_grid_are_padded(frames):
    picked = {r["time"]: r["north"] for r in stations.select_stations(frames, [0, 2]).collect()}
    assert picked == {EARLY: [1.0, None], LATE: [7.0, 9.0]}
    assert rows(stations.component_grid(frames, "north"), "time", "pos", "value") == [
        (EARLY, 0, 1.0), (EARLY, 1, None), (EARLY, 2, None), (LATE, 0, 7.0), (LATE, 1, 8.0), (LATE, 2, 9.0)]


def test_slice_takes_its_start_and_leaves_out_its_stop(frames):
    part = lambda a, z: rows(stations.slice_series(frames, a, z, ["east"], "A"), "time", "pos", "north", "east")
    assert part(LATE, None) == [(LATE, 1, None, 6.0)]
    assert part(EARLY, LATE) == [(EARLY, 0, None, 2.0)]
