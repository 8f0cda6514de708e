"""The nearest places around each place, without comparing all pairs.

Places lie on a unit sphere in a grid of cubes, so neither the poles nor the 180th meridian
is special. Cubes come in levels, each half as wide as the one before. A place's home is the
narrowest cube around it that holds enough places: the nearest ones then lie within the
cube's diagonal, and so in the 5 x 5 x 5 cubes of the same width around the home. One pass
over these finds them all, in a city as well as in a desert.

Places on one spot share their neighbours. The spot is searched for once, and gives others
only its first places by id, since more could never be listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: Levels of the grid; the narrowest cubes are about 24 m wide.
_LEVELS = 19
#: Places in a cube above which its spots are dealt out to several lists.
_CROWD = 2048
_CELL, _CUBE, _HOME = ["cx", "cy", "cz"], ["level", "x", "y", "z"], ["home_level", "home_x", "home_y", "home_z"]


def has_position(latitude: Column, longitude: Column) -> Column:
    """Whether both are numbers on the globe; NaN is greater than any number."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _with_points(places: DataFrame) -> DataFrame:
    """Add the place's point on the unit sphere and its cell, a cube of the last level."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.withColumns({"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)})
    return points.withColumns({cell: F.least(F.floor((F.col(p) + 1) * 2 ** (_LEVELS - 1)), F.lit(2 ** _LEVELS - 1)).cast("int")
                               for cell, p in zip(_CELL, ("px", "py", "pz"))})


def _metres(chord_squared: Column) -> Column:
    """Great-circle metres between points of the unit sphere, rounded."""
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(chord_squared) / 2, F.lit(1.0)))).cast("bigint")


def nearest_places(places: DataFrame, n: int) -> DataFrame:
    """(business_id, rank, neighbor_id, distance_m): the ``n`` nearest others of each place.

    ``places`` has business_id, latitude and longitude; rows without a usable position play
    no part. Ties go to the smaller id. With fewer others, all are listed.
    """
    places = places.where(has_position(F.col("latitude"), F.col("longitude"))).select("business_id", "latitude", "longitude")
    on_spot = Window.partitionBy("latitude", "longitude").orderBy("business_id")
    spots = _with_points(
        places.withColumn("at", F.row_number().over(on_spot)).where(F.col("at") <= n + 1)
        .groupBy("latitude", "longitude").agg(F.collect_list("business_id").alias("ids"))).checkpoint()

    cells = spots.groupBy(*_CELL).agg(F.sum(F.size("ids")).alias("places"))
    cubes = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))).withColumns(
        {cube: F.expr(f"shiftright({cell}, {_LEVELS} - level)") for cube, cell in zip(_CUBE[1:], _CELL)})
    filled = cubes.groupBy(*_CUBE).agg(F.sum("places").alias("filled"))
    enough = filled.where(F.col("filled") > n).select(*_CUBE)
    narrowest = cubes.join(enough, _CUBE).groupBy(*_CELL).agg(F.max(F.struct(*_CUBE)).alias("home"))
    # Where all places together are too few, the widest cube holds them all.
    homes = cells.join(narrowest, _CELL, "left").select(
        *_CELL, *[F.coalesce(F.col("home")[cube], F.lit(0)).alias(home) for cube, home in zip(_CUBE, _HOME)]).checkpoint()

    # Few bytes make many pairs here, so homes are dealt out to a number of tasks, not by size.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = homes.select(*_HOME).repartition(tasks, *_HOME).distinct().withColumn("level", F.col("home_level"))
    for cube, home in zip(_CUBE[1:], _HOME[1:]):
        around = around.withColumn(cube, F.explode(F.sequence(
            F.greatest(F.col(home) - 2, F.lit(0)), F.least(F.col(home) + 2, F.expr("shiftleft(1, level) - 1")))))
    # What a home sees is one list, except that each crowded cube has lists of its own.
    crowded = F.xxhash64("x", "y", "z", F.pmod(F.xxhash64(*_CELL), F.ceil(F.col("filled") / _CROWD)))
    seen = (around.join(filled, _CUBE).join(cubes.select(*_CUBE, *_CELL), _CUBE)
            .select(*_HOME, *_CELL, F.when(F.col("filled") > _CROWD, crowded).otherwise(F.lit(0)).alias("part"))
            .join(spots.select(*_CELL, F.struct("px", "py", "pz", "ids").alias("spot")), _CELL)
            .repartition(tasks, *_HOME).groupBy(*_HOME, "part").agg(F.collect_list("spot").alias("seen")))

    # The home's diagonal, with a metre more for what rounding makes equal.
    reach = F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), 1 - F.col("home_level")) + 1.01 / EARTH_RADIUS_M

    def apart(spot: Column) -> Column:
        x, y, z = (F.col(p) - spot[p] for p in ("px", "py", "pz"))
        return x * x + y * y + z * z

    def first(found: Column) -> Column:
        return F.slice(F.array_sort(F.flatten(found)), 1, n + 1)

    # Each place keeps the first few of a list at once, so pairs are never sorted or sent as rows.
    close = F.transform(F.filter("seen", lambda spot: apart(spot) <= F.col("reach")), lambda spot: F.transform(
        spot["ids"], lambda other: F.struct(_metres(apart(spot)).alias("distance_m"), other.alias("neighbor_id"))))
    nearest = (spots.drop("ids").join(homes.withColumn("reach", reach * reach), _CELL).repartition(tasks, *_HOME).join(seen, _HOME)
               .select("latitude", "longitude", first(close).alias("first"))
               .groupBy("latitude", "longitude").agg(first(F.collect_list("first")).alias("nearest")))

    others = F.slice(F.filter("nearest", lambda other: other["neighbor_id"] != F.col("business_id")), 1, n)
    return (places.join(nearest, ["latitude", "longitude"])
            .select("business_id", F.posexplode(others).alias("at", "other"))
            .select("business_id", (F.col("at") + 1).alias("rank"), "other.neighbor_id", "other.distance_m"))
