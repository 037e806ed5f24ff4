"""Groups of positions that lie near each other, directly or through others.

Positions are points on the unit sphere, sorted into cubes so small that all
points of a cube are near each other. Only neighbouring cubes are compared,
by the boxes around their points: two boxes are surely near, surely apart, or
are divided further. So crowded places cost no more than their outlines, and
no step pairs up all points of two cubes.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import EARTH_RADIUS_KM, great_circle_km
from tidemark.operators.components import connected_components
from tidemark.sources.workspace import ensure_checkpoint_dir

AXES = ("x", "y", "z")
#: Parts into which the side of a cube is divided when two boxes stay undecided.
PARTS = 4
#: Chords in cube sides that rounding could have put on the wrong side of the limit.
ROUNDING = 1e-6


def _points(places: DataFrame, side: float) -> DataFrame:
    """Distinct positions with their coordinates on the unit sphere, in cube sides."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.select("latitude", "longitude").distinct().select(
        "latitude",
        "longitude",
        (F.cos(lat) * F.cos(lon) / side).alias("x"),
        (F.cos(lat) * F.sin(lon) / side).alias("y"),
        (F.sin(lat) / side).alias("z"),
    )


def _cube(level: int) -> Column:
    return F.concat_ws(",", *[F.floor(F.col(a) * PARTS**level).cast("string") for a in AXES])


def _boxes(points: DataFrame, level: int) -> DataFrame:
    """The box around the points of every cube of a level, with one of its points."""
    bounds = [f(a).alias(f"{end}_{a}") for a in AXES for f, end in ((F.min, "least"), (F.max, "most"))]
    grouped = points.groupBy(_cube(max(level - 1, 0)).alias("parent"), _cube(level).alias("cube"))
    found = grouped.agg(*bounds, F.min(F.struct("latitude", "longitude")).alias("point"))
    return found.select("parent", "cube", F.struct("point", *[f"{end}_{a}" for a in AXES for end in ("least", "most")]).alias("box"))


def _near(reach_km: float, limit: float) -> Column:
    """Whether boxes ``a`` and ``b`` hold points within reach of each other; NULL if they must be divided."""
    apart, across = [], []
    for axis in AXES:
        gap = F.greatest(F.col(f"a.least_{axis}") - F.col(f"b.most_{axis}"), F.col(f"b.least_{axis}") - F.col(f"a.most_{axis}"), F.lit(0.0))
        span = F.greatest(F.col(f"a.most_{axis}") - F.col(f"b.least_{axis}"), F.col(f"b.most_{axis}") - F.col(f"a.least_{axis}"))
        apart.append(gap * gap)
        across.append(span * span)
    nearest, farthest = (F.sqrt(reduce(add, parts)) for parts in (apart, across))
    exact = great_circle_km("a.point.latitude", "a.point.longitude", "b.point.latitude", "b.point.longitude") <= reach_km
    return (
        F.when(farthest - nearest < ROUNDING, exact)
        .when(farthest < limit - ROUNDING, True)
        .when(nearest > limit + ROUNDING, False)
    )


def nearby_groups(places: DataFrame, reach_km: float) -> DataFrame:
    """``latitude``, ``longitude`` and ``place_group`` of each distinct position.

    Positions at most ``reach_km`` apart on the great circle share a group,
    directly or through others. ``places`` holds valid positions in degrees.
    Equal positions are returned once.
    """
    if not reach_km > 0:
        raise ValueError("reach_km must be positive")
    ensure_checkpoint_dir(places.sparkSession)
    chord = 2 * math.sin(min(reach_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    # Points of one cube are at most its diagonal apart, which is just below the limit.
    limit = math.sqrt(3) * (1 + 1e-6)
    points = _points(places, chord / limit).checkpoint()

    cubes = _boxes(points, 0).select("cube", "box")
    steps = range(-2, 3)
    ahead = [(i, j, k) for i in steps for j in steps for k in steps if (i, j, k) > (0, 0, 0)]
    own = [F.split("cube", ",")[n].cast("long") for n in range(3)]
    neighbours = F.array(*[F.concat_ws(",", *[(c + s).cast("string") for c, s in zip(own, step, strict=True)]) for step in ahead])
    other = cubes.select(F.col("cube").alias("other"), F.col("box").alias("b"))
    pairs = cubes.select(F.col("cube").alias("one"), F.col("box").alias("a"), F.explode(neighbours).alias("other")).join(other, "other")
    pairs = pairs.select("one", "other", F.col("one").alias("cube_a"), F.col("other").alias("cube_b"), "a", "b")

    links, level = [], 0
    while True:
        judged = pairs.withColumn("near", _near(reach_km, limit)).select("one", "other", "cube_a", "cube_b", "near").checkpoint()
        linked = judged.filter("near").select("one", "other").distinct()
        links.append(linked)
        undecided = judged.filter(F.col("near").isNull()).join(linked, ["one", "other"], "left_anti")
        if undecided.isEmpty():
            break
        level += 1
        boxes = _boxes(points, level)
        a, b = (boxes.select(F.col("parent").alias(f"cube_{x}"), F.col("cube").alias(f"part_{x}"), F.col("box").alias(x)) for x in "ab")
        pairs = undecided.join(a, "cube_a").join(b, "cube_b")
        pairs = pairs.select("one", "other", F.col("part_a").alias("cube_a"), F.col("part_b").alias("cube_b"), "a", "b")

    groups = connected_components(reduce(DataFrame.union, links)).withColumnRenamed("node", "cube")
    placed = points.select("latitude", "longitude", _cube(0).alias("cube")).join(groups, "cube", "left")
    return placed.select("latitude", "longitude", F.coalesce("component", "cube").alias("place_group"))
