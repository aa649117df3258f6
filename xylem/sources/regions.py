"""Region polygon layers from GeoJSON, into the table form the spatial joins use.

The layer becomes one row per polygon part: ``name``, ``part`` (0, 1, ...
within the name) and ``rings`` (``array<array<struct<x, y>>>``, shell
first, then holes), in metres of the region projection.  Layers given in
longitude/latitude are projected vertex by vertex with column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xylem.functions.geo import REGION_PROJECTION

# Property names that hold a region's name, in order of preference.
NAME_PROPERTIES = ["PRENAME", "PRNAME", "ENGLISH_NA", "NAME", "PROV_NAME"]

_RING = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def _feature_schema(props: list[str]) -> str:
    fields = ", ".join(f"`{p}`: string" for p in props)
    return (f"type string, properties struct<{fields}>, "
            "geometry struct<type: string, coordinates: string>")


def scan_regions(spark: SparkSession, path: str, lonlat: bool = False,
                 name_properties: list[str] = NAME_PROPERTIES) -> DataFrame:
    """Read a GeoJSON layer (a FeatureCollection document, or one feature per line).

    Polygons and multipolygons become one row per part.  With ``lonlat``
    the coordinates are longitude/latitude and are projected; otherwise
    they are taken as metres of the region projection already.  The name
    is the first present of ``name_properties``.
    """
    feature = _feature_schema(name_properties)
    raw = spark.read.text(path, wholetext=True)
    doc = F.from_json("value", f"struct<type: string, features: array<struct<{feature}>>>")
    lines = F.filter(F.split("value", "\n"), lambda l: F.trim(l) != "")
    one_per_line = F.transform(lines, lambda l: F.from_json(l, f"struct<{feature}>"))
    parsed = raw.select(doc.alias("doc"), one_per_line.alias("seq"))
    features = parsed.select(F.posexplode(F.when(
        F.col("doc.type") == "FeatureCollection", F.col("doc.features"))
        .otherwise(F.col("seq"))).alias("fid", "f"))
    return regions_from_features(features.select("fid", "f.*"), lonlat, name_properties)


def regions_from_features(features: DataFrame, lonlat: bool = False,
                          name_properties: list[str] = NAME_PROPERTIES) -> DataFrame:
    """Features (``properties``, ``geometry`` with raw JSON coordinates) to layer rows.

    Parts are numbered from 0 within each name, across all features of that
    name, in feature order (``fid`` when given).  The window runs over one
    name's parts only; region layers are fixed in size.
    """
    name = F.coalesce(*[F.col(f"properties.`{p}`") for p in name_properties])
    gtype, coords = F.col("geometry.type"), F.col("geometry.coordinates")
    parts = (F.when(gtype == "Polygon", F.array(F.from_json(coords, _RING)))
             .when(gtype == "MultiPolygon", F.from_json(coords, _MULTI)))
    fid = F.col("fid") if "fid" in features.columns else F.monotonically_increasing_id()
    rows = features.select(name.alias("name"), fid.alias("_fid"),
                           F.posexplode(parts).alias("_part", "poly"))
    order = Window.partitionBy("name").orderBy("_fid", "_part")
    rows = rows.withColumn("part", F.row_number().over(order) - 1)

    def vertex(p):
        if lonlat:
            x, y = REGION_PROJECTION.forward(p[1], p[0])
        else:
            x, y = p[0], p[1]
        return F.struct(x.alias("x"), y.alias("y"))

    rings = F.transform("poly", lambda ring: F.transform(ring, vertex))
    return rows.select("name", F.col("part").cast("int"), rings.alias("rings"))
