"""Matches that are near rather than equal: misspelled cities, and neighbouring airports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sinks.journal import stage

EARTH_KM = 6371.0


def shortened(name: Column, deletions: int) -> Column:
    """All texts that arise by deleting up to so many characters."""
    texts = F.array(name)
    for _ in range(deletions):
        one_less = lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda n: F.concat(F.substring(text, F.lit(1), n - 1), F.substring(text, n + 1, F.length(text)))
        )
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, one_less))))
    return texts


def match_cities_fuzzy(staged_demographics: DataFrame, dim_port: DataFrame, max_distance: int = 2) -> DataFrame:
    """Ports whose city is spelled almost like a demographic city that matches none, in the same state.

    Two names within ``max_distance`` edits have a text in common once up to
    so many characters are deleted from each, so candidates are found by an
    ordinary join on such texts; only they are compared letter by letter.
    """
    cities = staged_demographics.select("city", "state_code").where("city IS NOT NULL AND state_code IS NOT NULL").distinct()
    ports = dim_port.select("port_code", "city_name", "state_code").where("city_name IS NOT NULL").distinct()
    known = ports.select("state_code", F.lower("city_name").alias("_name")).distinct()
    unmatched = cities.withColumn("_name", F.lower("city")).join(known, ["state_code", "_name"], "left_anti")
    texts = lambda df, name: df.withColumn("_text", F.explode(shortened(F.lower(name), max_distance)))
    candidates = texts(unmatched.drop("_name"), "city").join(texts(ports, "city_name"), ["state_code", "_text"]).drop("_text").distinct()
    distance = F.levenshtein(F.lower("city"), F.lower("city_name"))
    return candidates.withColumn("distance", distance).where(F.col("distance") <= max_distance).select(
        "city", "state_code", "port_code", "city_name", "distance"
    )


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    level = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(level, F.lit(1.0))))


def airport_neighbours(dim_airport: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest places with another ident for every airport place.

    Places lie on a sphere inside a grid of cubes. Each looks into its own
    cube and those around it; all places nearer than one cube's side are in
    there. Places that find too few within that distance look again in a grid
    twice as wide, so the poles and the 180th meridian need no special care.
    Of places at one spot only the first ``k + 1`` can be anyone's neighbours.
    """
    spot = ["latitude", "longitude"]
    valid = "ident IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = dim_airport.where(valid).select("ident", *[(F.col(c) + F.lit(0.0)).alias(c) for c in spot]).distinct()
    places = places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    spark = dim_airport.sparkSession
    places = spark.read.parquet(stage(places, "places"))
    first = F.row_number().over(Window.partitionBy(*spot).orderBy("ident"))
    others = places.withColumn("_first", first).where(F.col("_first") <= k + 1)
    others = others.select(F.col("ident").alias("neighbour_ident"), *[F.col(c).alias(f"neighbour_{c}") for c in spot], "x", "y", "z")
    side = min(math.sqrt(4 * math.pi * (k + 1) / max(places.count(), 1)), 2.0)
    own = ["ident", *spot]
    order = ["distance_km", "neighbour_ident", "neighbour_latitude", "neighbour_longitude"]
    searching, found = places, None
    while True:
        cube = lambda axis: F.floor(F.col(axis) / side)
        around = searching
        for axis in "xyz":
            around = around.withColumn(f"c{axis}", F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1)))
        gridded = others.select(*order[1:], *[cube(axis).alias(f"c{axis}") for axis in "xyz"])
        pairs = around.join(gridded, ["cx", "cy", "cz"]).where("ident <> neighbour_ident")
        pairs = pairs.withColumn("distance_km", distance_km(*[F.col(c) for c in (*spot, "neighbour_latitude", "neighbour_longitude")]))
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*own).orderBy(*order))).where(F.col("rank") <= k)
        # Anything nearer than a straight line of one side lies in the cubes searched; a little less allows for rounding.
        reach = 2 * EARTH_KM * math.asin(min(side / 2, 1.0)) * (1 - 1e-9)
        complete = F.max(F.when((F.col("rank") == k) & (F.col("distance_km") < reach), 1)).over(Window.partitionBy(*own))
        ranked = spark.read.parquet(stage(ranked.withColumn("_complete", complete), "neighbours"))
        done = ranked if side >= 2 else ranked.where("_complete = 1")
        found = done if found is None else found.unionByName(done)
        if side >= 2:
            break
        searching = searching.join(done.select(*own).distinct(), own, "left_anti")
        searching = spark.read.parquet(stage(searching, "places-searching"))
        if searching.isEmpty():
            break
        side = min(2 * side, 2.0)
    return found.select(*own, "rank", *order[1:], "distance_km")
