"""Magnetometer network frames: per-minute arrays of station ids, positions and field.

A frame row holds parallel arrays (``ids, lat, lon, north, east, vertical``)
whose length and order may change between frames.  Everything here is
built from array expressions (``posexplode``, ``get``, ``transform``), so
frames are processed where they are read; the "first frame" of each
source file is a partial ``min_by`` aggregate, one row per source, joined
back by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = ("north", "east", "vertical")
ARRAYS = ("ids", "lat", "lon", "north", "east", "vertical")


def clean(x: Column) -> Column:
    """NaN becomes NULL."""
    return F.when(~F.isnan(x), x)


def element(arr: str | Column, pos: Column) -> Column:
    """The element at zero-based ``pos``; NULL when out of range or NaN."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return clean(F.get(a, pos))


def station_id(pos: Column, ids: str = "ids") -> Column:
    """Station code at ``pos``; an empty id is NULL."""
    return F.nullif(F.get(F.col(ids), pos), F.lit(""))


def in_box(lat: Column, lon: Column, box) -> Column:
    """Inclusive latitude-longitude box test; no wrap at 180; NULL fails."""
    lat_min, lat_max, lon_min, lon_max = box
    return F.coalesce(lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max), F.lit(False))


def _box_given(box) -> bool:
    return box is not None and all(b is not None for b in box)


def first_frames(frames: DataFrame) -> DataFrame:
    """The earliest frame of each source: ``source`` plus the frame's arrays."""
    picked = frames.groupBy("source").agg(F.min_by(F.struct(*ARRAYS), F.col("time")).alias("_f"))
    return picked.select("source", *[F.col("_f." + a).alias(a) for a in ARRAYS])


def station_readings(frames: DataFrame, box=None) -> DataFrame:
    """One row per frame and id position, with position and field values (NaN as NULL)."""
    df = frames.select("source", "time", *ARRAYS[1:], F.posexplode("ids").alias("pos", "_id"))
    pos = F.col("pos")
    out = df.select("source", "time", pos.cast("int").alias("pos"),
                    F.nullif(F.col("_id"), F.lit("")).alias("station_id"),
                    *[element(a, pos).alias(a) for a in ARRAYS[1:]])
    if _box_given(box):
        out = out.filter(in_box(F.col("lat"), F.col("lon"), box))
    return out


def list_stations(frames: DataFrame) -> DataFrame:
    """Stations of each source's first frame: pos, station_id, lat, lon."""
    first = first_frames(frames)
    df = first.select("source", "lat", "lon", F.posexplode("ids").alias("pos", "_id"))
    pos = F.col("pos")
    return df.select("source", pos.cast("int").alias("pos"),
                     F.nullif(F.col("_id"), F.lit("")).alias("station_id"),
                     element("lat", pos).alias("lat"), element("lon", pos).alias("lon"))


def stations_in_box(frames: DataFrame, box) -> DataFrame:
    """First-frame stations inside the box (all four bounds required)."""
    st = list_stations(frames)
    return st.filter(in_box(F.col("lat"), F.col("lon"), box)).select("source", "pos", "station_id")


def station_positions(frames: DataFrame, codes: list[str]) -> DataFrame:
    """Least zero-based position of each code in each source's first frame (NULL if absent)."""
    first = first_frames(frames)
    wanted = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    df = first.select("source", "ids", F.explode(wanted).alias("code"))
    pos = F.nullif(F.array_position(F.col("ids"), F.col("code")), F.lit(0)) - 1
    return df.select("source", "code", pos.cast("int").alias("pos"))


def station_series(frames: DataFrame, code: str, components=COMPONENTS, box=None,
                   align: str = "position") -> DataFrame:
    """One station's chosen components at every frame time.

    With ``align='position'`` the station's slot in the first frame of each
    source is used for every frame of that source; with ``align='id'`` each
    frame is searched for the code and frames without it give no row.  A
    source where the code is unknown, or whose first-frame position lies
    outside the box, gives no rows.  Components not asked for are NULL.
    """
    comps = [c for c in components if c in COMPONENTS]
    first = first_frames(frames)
    slot = F.nullif(F.array_position(F.col("ids"), F.lit(code)), F.lit(0)) - 1
    fp = first.select("source", slot.cast("int").alias("_slot"), "lat", "lon")
    fp = fp.select("source", "_slot", element("lat", F.col("_slot")).alias("_lat"),
                   element("lon", F.col("_slot")).alias("_lon")).filter(F.col("_slot").isNotNull())
    if _box_given(box):
        fp = fp.filter(in_box(F.col("_lat"), F.col("_lon"), box))
    df = frames.join(fp.select("source", "_slot"), "source", "left_semi" if align == "id" else "inner")
    if align == "id":
        df = df.withColumn("_slot", (F.nullif(F.array_position(F.col("ids"), F.lit(code)), F.lit(0)) - 1)
                           .cast("int")).filter(F.col("_slot").isNotNull())
    vals = [element(c, F.col("_slot")).alias(c) if c in comps else F.lit(None).cast("double").alias(c)
            for c in COMPONENTS]
    return df.select("source", "time", *vals)


def select_stations(frames: DataFrame, positions: list[int]) -> DataFrame:
    """Per frame, the three components at ``positions`` (NULL where short or NaN)."""
    idx = F.array(*[F.lit(int(p)) for p in positions]) if positions else F.array().cast("array<int>")

    def pick(component: str) -> Column:
        return F.transform(idx, lambda i: clean(F.get(F.col(component), i)))

    return frames.select("source", "time", *[pick(c).alias(c) for c in COMPONENTS])


def component_grid(frames: DataFrame, component: str) -> DataFrame:
    """Dense (frame, pos) grid of one component, padded to each source's widest frame."""
    if component not in COMPONENTS:
        raise ValueError(f"unknown component {component!r}")
    widths = frames.groupBy("source").agg(F.max(F.size("ids")).alias("_w"))
    df = frames.select("source", "time", component).join(widths, "source")
    df = df.filter(F.col("_w") > 0).select(
        "source", "time", component, F.explode(F.sequence(F.lit(0), F.col("_w") - 1)).alias("pos"))
    return df.select("source", "time", F.col("pos").cast("int").alias("pos"),
                     element(component, F.col("pos")).alias("value"))


def slice_series(frames: DataFrame, start, stop, components=(), station: str | None = None) -> DataFrame:
    """Readings with start <= time < stop, chosen components (empty means all), one station optionally."""
    f = frames
    if start is not None:
        f = f.filter(F.col("time") >= F.lit(start).cast("timestamp_ntz"))
    if stop is not None:
        f = f.filter(F.col("time") < F.lit(stop).cast("timestamp_ntz"))
    df = station_readings(f)
    if station is not None:
        df = df.filter(F.col("station_id") == F.lit(station))
    chosen = [c for c in components if c in COMPONENTS] or list(COMPONENTS)
    return df.select("source", "time", "pos", "station_id",
                     *[F.col(c) if c in chosen else F.lit(None).cast("double").alias(c) for c in COMPONENTS])


def electrojet_index(frames: DataFrame, lat_min: float = 40, lat_max: float = 80) -> DataFrame:
    """Span between the highest and lowest northward field over all stations between two latitudes, per time.

    Readings without an id or with a number that isn't finite don't count.
    Of stations with the same extreme value, the one with the least id is named.
    """
    finite = lambda c: F.abs(c) < float("inf")
    reading = frames.select("time", F.inline(F.arrays_zip("ids", "lat", "north")))
    reading = reading.filter((F.col("ids") != "") & F.col("lat").between(lat_min, lat_max) & finite(F.col("north")))
    return reading.groupBy("time").agg(
        F.max("north").alias("upper"), F.min("north").alias("lower"), (F.max("north") - F.min("north")).alias("span"),
        F.min(F.struct(-F.col("north"), "ids"))["ids"].alias("upper_station"),
        F.min(F.struct("north", "ids"))["ids"].alias("lower_station"),
        F.count_distinct("ids").alias("stations"))
