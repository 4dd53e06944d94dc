"""Zone enrichment: attaching pickup and drop-off zone names to trips.

The lookup is a small dimension read as text. Its key is typed once (trimmed, base-10 integer text only), so
malformed ids never fail the job and never match. A lookup id listed twice matches twice, multiplying its
trips, as a plain equi-join does.

The joins carry no hints: Spark broadcasts a lookup that is small by its size, and splits the trips of a hot zone
at run time when it isn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.ids import lookup_id


def typed_lookup(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """The lookup with ``zone_key``: the trimmed id as a bigint, NULL when it is not a number."""
    return zones.withColumn("zone_key", lookup_id(key))


def _side(lookup: DataFrame, prefix: str, columns: tuple[str, ...]) -> DataFrame:
    return lookup.where(F.col("zone_key").isNotNull()).select(
        F.col("zone_key").alias(f"{prefix}_zone_key"), *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def enrich_zones(trips: DataFrame, zones: DataFrame, pickup: str = "PULocationID", dropoff: str = "DOLocationID",
                 how: str = "left", columns: tuple[str, ...] = ("Zone",)) -> DataFrame:
    """Join the lookup at both ends, adding ``PU<col>`` and ``DO<col>`` for each of ``columns``.

    ``how="left"`` keeps unmatched trips with NULL names; ``how="inner"`` keeps only trips whose two ends
    both match a lookup row.
    """
    lookup = typed_lookup(zones)
    pu, do = _side(lookup, "PU", columns), _side(lookup, "DO", columns)
    joined = (trips.join(pu, F.col(pickup).cast("bigint") == F.col("PU_zone_key"), how)
                   .join(do, F.col(dropoff).cast("bigint") == F.col("DO_zone_key"), how))
    return joined.drop("PU_zone_key", "DO_zone_key")


def join_zones_inner(trips: DataFrame, zones: DataFrame, **kwargs) -> DataFrame:
    """Both ends must exist in the lookup."""
    return enrich_zones(trips, zones, how="inner", **kwargs)


def join_pickup_zone(trips: DataFrame, zones: DataFrame, pickup: str = "PULocationID",
                     columns: tuple[str, ...] = ("Zone",), how: str = "left") -> DataFrame:
    """Left-join the lookup on the pickup id only, adding the lookup ``columns`` unprefixed."""
    lookup = typed_lookup(zones)
    side = lookup.where(F.col("zone_key").isNotNull()).select("zone_key", *columns)
    return trips.join(side, F.col(pickup).cast("bigint") == F.col("zone_key"), how).drop("zone_key")
