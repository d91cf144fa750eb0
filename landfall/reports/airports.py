"""Airport proximity reports."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.geo import is_usable_position
from landfall.operators.nearest import nearest_target
from landfall.operators.proximity import cluster_points
from landfall.sources import Source
from landfall.star.airports import IS_LARGE, parsed_sites
from landfall.star.dataset import Dataset

_HAS_VALID_COORDINATES = is_usable_position("longitude", "latitude")


def nearest_large_airport(spark: SparkSession, data: str | Source) -> DataFrame:
    """Find the nearest large airport to every small and medium domestic airport with valid coordinates."""
    airports = Dataset(spark, data).airports_dimension()
    points = airports.selectExpr(
        "ident AS id",
        "state_code",
        "x_coordinate AS longitude",
        "y_coordinate AS latitude",
        f"{IS_LARGE} AS is_hub",
    ).where(_HAS_VALID_COORDINATES)
    nearest = nearest_target(
        points.where("NOT is_hub").drop("is_hub"), points.where("is_hub").drop("is_hub")
    )
    return nearest.selectExpr(
        "id AS ident",
        "target.id AS hub_ident",
        "distance_km",
        "(state_code = target.state_code) IS TRUE AS same_state",
    )


def cluster_duplicate_airports(
    spark: SparkSession, data: str | Source, radius_km: float = 0.5
) -> DataFrame:
    """Cluster landing sites worldwide by proximity to identify likely duplicates."""
    sites = parsed_sites(Dataset(spark, data).source.airports()).where(
        f"well_formed_position AND {_HAS_VALID_COORDINATES}"
    )
    clusters = cluster_points(
        sites.selectExpr("ident AS id", "longitude", "latitude"), radius_km
    )
    return clusters.selectExpr(
        "id AS ident", "cluster_id AS cluster_ident", "cluster_size"
    )
