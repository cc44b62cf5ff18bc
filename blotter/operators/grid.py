"""A square grid index that turns proximity and containment joins into equi-joins on ``cell_x`` and ``cell_y``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.plane import cell_index

CELL_COLUMNS = ("cell_x", "cell_y")


def with_cell(points: DataFrame, cell_feet: int) -> DataFrame:
    """Add the grid cell containing each row's ``x`` and ``y`` coordinates."""
    return points.withColumns(
        {f"cell_{axis}": cell_index(F.col(axis), cell_feet) for axis in "xy"}
    )


def explode_to_cells(
    df: DataFrame,
    x_range: tuple[str, str],
    y_range: tuple[str, str],
    cell_feet: int,
    margin: int = 0,
) -> DataFrame:
    """Explode each row to every cell that overlaps its bounding box, buffered by ``margin`` feet."""

    def explode_axis(min_col: str, max_col: str) -> Column:
        lower = F.col(min_col).cast("long") - margin
        upper = F.col(max_col).cast("long") + margin
        return F.explode(
            F.sequence(cell_index(lower, cell_feet), cell_index(upper, cell_feet))
        )

    return df.withColumn("cell_x", explode_axis(*x_range)).withColumn(
        "cell_y", explode_axis(*y_range)
    )


def explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Explode each row to the 3x3 neighbourhood of its cell; ``is_own`` flags the original cell."""
    offsets = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    dx, dy = F.col("_step_x"), F.col("_step_y")
    shifted_cols = {"cell_x": F.col("cell_x") + dx, "cell_y": F.col("cell_y") + dy}
    exploded = cells.withColumn("_step_x", offsets).withColumn("_step_y", offsets)
    return exploded.withColumns({**shifted_cols, "is_own": (dx == 0) & (dy == 0)}).drop(
        "_step_x", "_step_y"
    )
