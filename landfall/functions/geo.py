"""Coordinates and distances on a spherical earth, in degrees and kilometres."""

import math

EARTH_RADIUS_KM = 6371.0


def is_usable_position(longitude: str, latitude: str) -> str:
    """Check that coordinates are in range and not (0, 0), which sources use as a placeholder for 'unknown'."""
    return f"(abs({longitude}) <= 180 AND abs({latitude}) <= 90 AND ({longitude} != 0 OR {latitude} != 0))"


def great_circle_km(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> str:
    """Compute the great-circle distance using the haversine formula."""
    haversine = (
        f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2) "
        f"+ cos(radians({latitude_a})) * cos(radians({latitude_b})) "
        f"* pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {haversine}))))"


def cartesian_km(longitude: str, latitude: str) -> dict[str, str]:
    """Convert to earth-centred x, y and z coordinates, which need no special handling at the poles or date line."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return {
        "x": f"{axis_distance} * cos(radians({longitude}))",
        "y": f"{axis_distance} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_KM}D * sin(radians({latitude}))",
    }


def chord_km(surface_km: float) -> float:
    """Convert the great-circle distance ``surface_km`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))
