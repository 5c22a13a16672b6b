"""Nearest neighbours on a sphere.

Rows at one point are looked at together: of each point only the ``k + 1`` least ids matter,
so a point that holds a third of all rows costs no more than another.  Points become places
in space, where neither poles nor the 180-degree meridian are special, and are sorted along
a curve through nested cubes.  The points next to each other on it bound how far a point's
neighbours can be.  All points within that distance lie in at most eight cubes of twice
that size, which an equality join finds; nothing further away is ever compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage

EARTH_KM = 6371.0
FINEST = 40  # cubes have sides from 2 (the whole sphere) down to 2 ** -39 of its radius


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two points with ``lat`` and ``lon`` in degrees."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2))
    h = half(lat_a - lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(f"{a}.lon") - F.radians(f"{b}.lon"))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def curve_position(x: Column, y: Column, z: Column, bits: int = 20) -> Column:
    """Position along a curve through nested cubes: the coordinates' bits, taken in turn."""
    def spread(value: Column) -> Column:
        cell = F.least(((value + 1) / 2 * (1 << bits)).cast("long"), F.lit((1 << bits) - 1))
        for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
            cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
        return cell
    return spread(x) + 2 * spread(y) + 4 * spread(z)


def reach_of_neighbours(points: DataFrame, k: int) -> DataFrame:
    """``points``, sorted along the curve, with ``reach``: no less than the way to the k-th nearest other point."""
    def measure(batches):
        import numpy as np

        for batch in batches:
            at = batch[["x", "y", "z"]].to_numpy()
            ways = np.full((len(at), 2 * k), 2.0)
            for step in range(1, min(k, len(at) - 1) + 1):
                way = np.sqrt(((at[step:] - at[:-step]) ** 2).sum(axis=1))
                ways[step:, step - 1] = way
                ways[:-step, k + step - 1] = way
            reach = np.partition(ways, k - 1, axis=1)[:, k - 1]
            # A point with enough ids needs no other; rounding must not hide a neighbour.
            yield batch.assign(reach=np.where(batch["ids"].map(len) > k, 0.0, reach) * (1 + 1e-9) + 1e-12)

    return points.mapInPandas(measure, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema) + ", reach double")


def cells(points: DataFrame, levels: Column, margin: Column) -> DataFrame:
    """One row per point, level and cube within ``margin`` of it."""
    out = points.withColumn("level", F.explode(levels))
    size = F.pow(F.lit(2.0), 1 - F.col("level"))
    for axis in "xyz":
        ends = [F.floor((F.col(axis) + 1 + way) / size) for way in (-margin, margin)]
        out = out.withColumn(f"c{axis}", F.explode(F.sequence(*ends)))
    return out


def nearest_on_sphere(places: DataFrame, k: int = 5, node: str = "id", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``node``, rank, neighbour_id and distance_km: the ``k`` nearest other rows of every row.

    Rows without a position on the sphere take no part.  Equal distances are ordered by id.
    With fewer than ``k`` other rows, all are listed.
    """
    inside = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    # A pole has every longitude, and 180 degrees west is 180 degrees east.
    one_lon = F.when(F.abs(lat) == 90, 0.0).when(F.col(lon) == -180, 180.0).otherwise(F.col(lon) + 0.0)
    rows = places.where(inside).select(F.col(node).alias("id"), (F.col(lat) + 0.0).alias("lat"), one_lon.alias("lon"))
    least = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    points = rows.withColumn("nth", least).where(F.col("nth") <= k + 1).groupBy("lat", "lon").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    lat_r, lon_r = F.radians("lat"), F.radians("lon")
    points = points.withColumns({"x": F.cos(lat_r) * F.cos(lon_r), "y": F.cos(lat_r) * F.sin(lon_r), "z": F.sin(lat_r)})
    points = points.withColumn("along", curve_position(F.col("x"), F.col("y"), F.col("z"))).repartitionByRange("along").sortWithinPartitions("along")
    points = stage(reach_of_neighbours(points, k).withColumn(
        "level", F.greatest(F.lit(0), F.least(F.lit(FINEST), F.floor(-F.log2("reach")).cast("int")))), "points")

    # Cubes of a level are at least twice as wide as the reach of the points that look there.
    used = [r["level"] for r in points.select("level").distinct().collect()] or [0]
    asking = cells(points.select("lat", "lon", "x", "y", "z", "reach", "level"), F.array("level"), F.col("reach"))
    held = cells(points.select("lat", "lon", "x", "y", "z", "ids"), F.array(*map(F.lit, sorted(used))), F.lit(0.0))
    cube = ["level", "cx", "cy", "cz"]
    a = asking.select(F.struct("lat", "lon").alias("a"), *[F.col(c).alias(f"a{c}") for c in "xyz"], "reach", *cube)
    b = held.select(F.struct("lat", "lon").alias("b"), *[F.col(c).alias(f"b{c}") for c in "xyz"], "ids", *cube)
    way = reduce(lambda s, t: s + t, [F.pow(F.col(f"a{c}") - F.col(f"b{c}"), F.lit(2)) for c in "xyz"])
    near = a.join(b, cube).where(way <= F.pow("reach", F.lit(2)))
    near = near.select("a", distance_km("a", "b").alias("distance_km"), F.explode("ids").alias("id"))
    order = F.row_number().over(Window.partitionBy("a").orderBy("distance_km", "id"))
    found = (near.withColumn("nth", order).where(F.col("nth") <= k + 1).groupBy("a")
             .agg(F.sort_array(F.collect_list(F.struct("distance_km", F.col("id").alias("neighbour_id")))).alias("found")))

    # A row of a point may be among the point's own nearest.
    others = F.slice(F.filter("found", lambda f: f["neighbour_id"] != F.col("id")), 1, k)
    return (rows.join(found.select("a.lat", "a.lon", "found"), ["lat", "lon"])
            .select("id", F.posexplode(others).alias("nth", "other"))
            .select(F.col("id").alias(node), (F.col("nth") + 1).cast("int").alias("rank"), "other.neighbour_id", "other.distance_km"))
