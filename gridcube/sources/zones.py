"""GeoJSON zone files: polygons with their properties, and unparseable files.

Each file body is parsed once with Spark's JSON-to-VARIANT parser, so a
file that is truncated or not JSON is detected exactly, without a Python
parser in the loop. Features are exploded with their position, and every
field is read from the variant with a type, which also copes with
coordinates whose depth depends on the geometry type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_COLUMNS = [
    "zone_path",
    "ordinal",
    "feature_id",
    "code",
    "name",
    "kind",
    "n_rings",
    "n_vertices",
    "rings",
]


def _parsed(zone_files: DataFrame) -> DataFrame:
    no_mark = F.regexp_replace(F.col("body"), "^\ufeff", "")
    body = F.regexp_replace(no_mark, r"^\s+|\s+$", "")
    parsed = zone_files.select(
        F.col("path").alias("zone_path"), F.try_parse_json(body).alias("doc")
    )
    return parsed.withColumn(
        "features", F.try_variant_get(F.col("doc"), "$.features", "array<variant>")
    )


def zone_file_quarantine(zone_files: DataFrame) -> DataFrame:
    """Zone files whose body is not JSON, or not an object with a features list."""
    p = _parsed(zone_files)
    reason = F.when(F.col("doc").isNull(), F.lit("invalid_json")).otherwise(
        F.lit("no_feature_list")
    )
    return p.where(F.col("features").isNull()).select("zone_path", reason.alias("reason"))


def _text(v: F.Column, path: str) -> F.Column:
    return F.try_variant_get(v, path, "string")


def read_zones(zone_files: DataFrame) -> DataFrame:
    """Every Polygon feature of every parseable zone file, one row each.

    ``ordinal`` is the feature's 0-based position among all features, so
    other geometry types keep their place. Positions keep their first two
    numbers, ``[lon, lat]``.
    """
    p = _parsed(zone_files).where(F.col("features").isNotNull())
    feats = p.select("zone_path", F.posexplode("features").alias("ordinal", "f"))
    polys = feats.where(_text(F.col("f"), "$.geometry.type") == F.lit("Polygon"))
    raw = F.try_variant_get(
        F.col("f"), "$.geometry.coordinates", "array<array<array<double>>>"
    )
    rings = F.transform(raw, lambda ring: F.transform(ring, lambda pos: F.slice(pos, 1, 2)))
    out = polys.select(
        "zone_path",
        F.col("ordinal").cast("int").alias("ordinal"),
        _text(F.col("f"), "$.id").alias("feature_id"),
        _text(F.col("f"), "$.properties.code").alias("code"),
        _text(F.col("f"), "$.properties.name").alias("name"),
        _text(F.col("f"), "$.properties.kind").alias("kind"),
        rings.alias("rings"),
    )
    return out.select(
        "zone_path",
        "ordinal",
        "feature_id",
        "code",
        "name",
        "kind",
        F.size("rings").cast("int").alias("n_rings"),
        F.size(F.get(F.col("rings"), 0)).cast("int").alias("n_vertices"),
        "rings",
    )


def first_zone(zones: DataFrame) -> DataFrame:
    """The Polygon with the lowest ordinal in each zone file."""
    first = zones.groupBy("zone_path").agg(
        F.min_by(F.struct("ordinal", "feature_id", "code", "name"), "ordinal").alias("z")
    )
    return first.select("zone_path", "z.ordinal", "z.feature_id", "z.code", "z.name")
