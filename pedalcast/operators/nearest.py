"""Exact geospatial nearest-neighbour search using equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    sequence,
    struct,
    when,
)

from pedalcast.functions.geo import to_cartesian_km, distance_km
from pedalcast.operators.columns import union_by_name
from pedalcast.workspace import materialize

# The search expands through these fractions of the radius. In dense areas, points match in an early pass and are
# never joined to the many sites within the full radius.
_SEARCH_RADIUS_FRACTIONS = (1 / 16, 1 / 4, 1)

# A 1 mm tolerance prevents floating-point error from excluding a site on the boundary of the radius.
_TOLERANCE_KM = 1e-6


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    site_id: str,
    radius_km: float,
) -> DataFrame:
    """Return the nearest site with the same `keys` for each distinct point, with its distance in `km`.

    Both inputs need `latitude` and `longitude`. Ties go to the lowest id. Points with no site in range are dropped.
    """
    point_cols = [*keys, "latitude", "longitude"]
    sites = materialize(sites.groupBy(*point_cols).agg(F.min(site_id).alias(site_id)))
    unmatched = points.select(*point_cols).distinct()
    matches = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        results = materialize(
            _find_nearest_within_radius(
                unmatched, sites, keys, site_id, radius_km * fraction
            )
        )
        matches.append(results.filter(isnotnull(site_id)))
        unmatched = results.filter(isnull(site_id)).select(*point_cols)
    return union_by_name(*matches)


def find_candidate_sites(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    site_id: str,
    radius_km: float,
) -> DataFrame:
    """Left join each point to its candidate sites, with the distance in `km`. All sites within the radius are included.

    Space is divided into a 3D grid of cells as wide as the search diameter. Each site is replicated to the eight cells
    that its bounding box overlaps, so a point only needs to join on its own cell.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    axes = to_cartesian_km(latitude, longitude)
    padded_radius = radius_km + _TOLERANCE_KM
    cell_width = 2 * padded_radius

    site_cells = sites
    for axis, position in axes.items():
        cell_range = sequence(
            floor((position - padded_radius) / cell_width),
            floor((position + padded_radius) / cell_width),
        )
        site_cells = site_cells.withColumn(axis, explode(cell_range))
    site_cells = site_cells.select(
        *keys, *axes, site_id, struct(latitude, longitude).alias("site")
    )

    distance = distance_km(
        latitude, longitude, col("site.latitude"), col("site.longitude")
    )
    return (
        points.withColumns(
            {axis: floor(position / cell_width) for axis, position in axes.items()}
        )
        .join(site_cells.hint("merge"), [*keys, *axes], "left")
        .select(*points.columns, site_id, when(isnotnull("site"), distance).alias("km"))
    )


def _find_nearest_within_radius(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    site_id: str,
    radius_km: float,
) -> DataFrame:
    """Return every point with its nearest site within the radius, or nulls if there is none."""
    nearest = F.min(when(col("km") <= radius_km, struct("km", site_id)))
    candidates_by_point = find_candidate_sites(
        points, sites, keys, site_id, radius_km
    ).groupBy(*points.columns)
    return candidates_by_point.agg(nearest.alias("nearest")).select(
        *points.columns, "nearest.*"
    )
