"""Jobs over magnetometer station frames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from archspark.jobs.base import table
from archspark.operators import stations as st

# Northern auroral-zone box used by the box jobs: latitude 55..90, longitude -180..180.
AURORAL_BOX = (55.0, 90.0, -180.0, 180.0)
# Station codes looked up by the position and series jobs (one is absent on purpose).
CODES = ["ADW", "AEC", "AGG", "NOSUCH"]


def _frames(spark, root):
    return table(spark, root, "station_frames")


def station_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per frame and station slot."""
    return st.station_readings(_frames(spark, root))


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations of each source's first frame."""
    return st.list_stations(_frames(spark, root))


LIST_STATIONS_SQL = """
WITH f AS (SELECT source, arg_min(ids, time) AS ids, arg_min(lat, time) AS lat, arg_min(lon, time) AS lon
           FROM station_frames GROUP BY source)
SELECT source, CAST(p - 1 AS INTEGER) AS pos, nullif(ids[p], '') AS station_id,
       CASE WHEN NOT isnan(lat[p]) THEN lat[p] END AS lat, CASE WHEN NOT isnan(lon[p]) THEN lon[p] END AS lon
FROM f, range(1, len(ids) + 1) t(p)
"""


def stations_in_box(spark: SparkSession, root: str) -> DataFrame:
    """First-frame stations inside the auroral box."""
    return st.stations_in_box(_frames(spark, root), AURORAL_BOX)


def station_positions(spark: SparkSession, root: str) -> DataFrame:
    """Slot of each looked-up station code in each source's first frame."""
    return st.station_positions(_frames(spark, root), CODES)


def station_series(spark: SparkSession, root: str) -> DataFrame:
    """North and vertical field of station AEC at every frame time."""
    return st.station_series(_frames(spark, root), "AEC", ["north", "vertical"])


def select_stations(spark: SparkSession, root: str) -> DataFrame:
    """Components at slots 0, 5 and 70 of every frame."""
    return st.select_stations(_frames(spark, root), [0, 5, 70])


def component_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense time-by-slot grid of the north component."""
    return st.component_grid(_frames(spark, root), "north")


def slice_series(spark: SparkSession, root: str) -> DataFrame:
    """East and vertical readings from 2000 through 2019."""
    return st.slice_series(_frames(spark, root), datetime(2000, 1, 1), datetime(2020, 1, 1),
                           ["east", "vertical"])


def electrojet_index(spark: SparkSession, root: str) -> DataFrame:
    """Auroral current strength at every time, from stations between 40 and 80 degrees north."""
    return st.electrojet_index(_frames(spark, root))


ELECTROJET_INDEX_SQL = """
WITH r AS (SELECT time, unnest(ids) AS id, unnest(lat) AS lat, unnest(north) AS north FROM station_frames),
ok AS (SELECT * FROM r WHERE id <> '' AND isfinite(lat) AND lat BETWEEN 40 AND 80 AND isfinite(north)),
t AS (SELECT time, max(north) AS upper, min(north) AS lower, count(DISTINCT id) AS stations FROM ok GROUP BY time)
SELECT t.time, upper, lower, upper - lower AS span, min(id) FILTER (WHERE north = upper) AS upper_station,
       min(id) FILTER (WHERE north = lower) AS lower_station, stations
FROM t JOIN ok ON ok.time = t.time GROUP BY t.time, upper, lower, stations
"""
