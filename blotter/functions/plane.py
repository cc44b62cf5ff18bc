"""Column expressions for planar city coordinates, in feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_coordinates(x: str = "x", y: str = "y") -> Column:
    """Return whether a row has coordinates. The export encodes missing coordinates as null or (0, 0)."""
    return (
        F.col(x).isNotNull()
        & F.col(y).isNotNull()
        & ((F.col(x) != 0) | (F.col(y) != 0))
    )


def cell_index(coordinate: Column, cell_size_feet: int) -> Column:
    """Return the grid column or row index of a coordinate."""
    return F.floor(coordinate / cell_size_feet)


def within_distance(dx: Column, dy: Column, radius_feet: int) -> Column:
    """Return whether the offset (``dx``, ``dy``) is within ``radius_feet``, using exact integer arithmetic."""
    return dx * dx + dy * dy <= radius_feet * radius_feet
