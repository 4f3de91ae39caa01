"""Smoothed heat surface of the map: every point's magnitude spread over the pixels around it."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pixels across the square Web Mercator world map at zoom 5, and the map's radius and blur in pixels.
MAP_PIXELS, RADIUS, BLUR = 8192, 15, 22


def heat_surface(points: DataFrame, pixels: int = MAP_PIXELS, radius: int = RADIUS, blur: int = BLUR) -> DataFrame:
    """Summed intensity per map pixel of points with latitud, longitud and magnitud.

    Weights are 1 within the radius and fall to 0 over the blur. They are scaled so that each
    point adds exactly its magnitude to the map. Points of one pixel are added up before they
    are spread, so the work depends on the pixels that hold points, not on the points.
    """
    reach = radius + blur
    weight = lambda d: 1.0 if d <= radius else max(0.0, (reach - d) / blur)
    total = math.fsum(weight(math.hypot(x, y)) for x, y in product(range(-reach, reach + 1), repeat=2))
    latitude = F.radians("latitud")
    at = points.groupBy(
        F.floor(pixels * (F.col("longitud") + 180) / 360).cast("int").alias("x"),
        F.floor(pixels * (F.lit(0.5) - F.ln(F.tan(math.pi / 4 + latitude / 2)) / (2 * math.pi))).cast("int").alias("y"),
    ).agg(F.sum("magnitud").alias("magnitud"))
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    spread = at.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
    d = F.sqrt((F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")).cast("double"))
    share = F.when(d <= radius, 1.0).otherwise((reach - d) / blur)
    return (
        spread.where(d < reach)
        .groupBy((F.col("x") + F.col("dx")).alias("pixel_x"), (F.col("y") + F.col("dy")).alias("pixel_y"))
        .agg(F.sum(F.col("magnitud") * share / total).alias("intensidad"))
    )
