"""Ride counts and revenue per map tile, for maps with too many rides to draw singly.

Tiles are those of web maps: zoom level z divides the world into 2**z columns and rows, and a
tile is made of four tiles of the next level. Rides are therefore counted once, at the finest
level, and the tiles of all levels are sums over that small table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZOOM_LEVELS = range(10, 17)
# Web maps end here; nearer to the poles rows grow without bound.
GREATEST_LATITUDE = 85.0


def _on_map(lat: str, lng: str) -> Column:
    """Whether a point has a tile; NULL coordinates have none."""
    inside = F.col(lat).between(-GREATEST_LATITUDE, GREATEST_LATITUDE)
    return inside & (F.col(lng) >= -180) & (F.col(lng) < 180)


def tile(lat: str, lng: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile that holds a point given in degrees."""
    phi, n = F.radians(lat), float(2**zoom)
    across = (F.col(lng) + 180) / 360
    down = (1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2
    return F.floor(n * across).cast("int"), F.floor(n * down).cast("int")


def ride_map_tiles(rides: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Rides started and ended, and the revenue of those started, per zoom level and tile.

    Only rides with both ends on the map count. ``revenue`` is NULL where no amount is known.
    """
    finest = max(zooms)
    ends = [
        F.struct(
            *(c.alias(n) for c, n in zip(tile(f"{end}_lat", f"{end}_lng", finest), ("tile_x", "tile_y"))),
            F.lit(int(end == "start")).alias("started"), F.lit(int(end == "end")).alias("ended"),
            (F.col("gross_amount") if end == "start" else F.lit(None)).cast("decimal(18,4)").alias("amount"),
        )
        for end in ("start", "end")
    ]
    drawn = rides.where(_on_map("start_lat", "start_lng") & _on_map("end_lat", "end_lng"))
    level = drawn.select(F.inline(F.array(*ends))).groupBy("tile_x", "tile_y").agg(
        F.sum("started").alias("rides_started"), F.sum("ended").alias("rides_ended"),
        F.sum("amount").cast("decimal(28,4)").alias("revenue"),
    )
    parents = F.array(*[
        F.struct(
            F.lit(zoom).alias("zoom"),
            *(F.shiftright(c, finest - zoom).alias(c) for c in ("tile_x", "tile_y")),
        )
        for zoom in zooms
    ])
    return level.select(F.inline(parents), "rides_started", "rides_ended", "revenue").groupBy(
        "zoom", "tile_x", "tile_y"
    ).agg(
        F.sum("rides_started").alias("rides_started"), F.sum("rides_ended").alias("rides_ended"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )
