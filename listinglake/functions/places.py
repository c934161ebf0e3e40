"""SQL expressions for address normalization and geospatial calculations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

EARTH_RADIUS_M = 6_371_000

BAD_COORDINATES = (
    "(abs(Latitude) > 90 OR abs(Longitude) > 180 OR (Latitude = 0 AND Longitude = 0))"
)


def lower_ascii(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def address_key(address: str, postal_code: str) -> str:
    """Build a normalized ``struct(street, zip)`` key for matching addresses.

    The key is null if either input is missing or the house number is the placeholder 0.
    """
    street = f"regexp_replace(trim({lower_ascii(address)}), ' +', ' ')"
    has_address = f"trim({address}) != '' AND NOT startswith(trim({address}), '0 ')"
    key = f"named_struct('street', {street}, 'zip', left({postal_code}, 5))"
    return f"CASE WHEN {has_address} AND {postal_code} != '' THEN {key} END"


def haversine_distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Compute the great-circle distance in metres using the haversine formula."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat}))"
        f" * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D))))"


def to_ecef_m(lat: str, lon: str) -> dict[str, str]:
    """Convert to spherical ECEF coordinates in metres, continuous at the poles and antimeridian."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({lat}))"
    return {
        "x": f"{xy_radius} * cos(radians({lon}))",
        "y": f"{xy_radius} * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    }
