"""Square tile and pixel grids over the map, indexed from its north-west corner.

Tile and pixel grids differ only in resolution, so the functions take ``grid_size``, the number of
cells along one side of the map: ``tiles_per_side(zoom)`` or ``pixels_per_side(zoom)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import ColumnLike, as_column
from wakemap.functions.mercator import WORLD_WIDTH_M

TILE_SIZE = 1024
MAX_ZOOM = 14

# A lowercase prefix followed by three integers without leading zeros.
_TILE_NAME_PATTERN = r"\Atile(?:_(?:0|[1-9][0-9]{0,4})){3}\z"


def tiles_per_side(zoom: ColumnLike) -> Column | int:
    """Return the number of tiles along one side of the map."""
    return (
        1 << zoom
        if isinstance(zoom, int)
        else F.call_function("shiftleft", F.lit(1), as_column(zoom))
    )


def pixels_per_side(zoom: ColumnLike, tile_size: int = TILE_SIZE) -> Column | int:
    """Return the number of pixels along one side of the map."""
    return tiles_per_side(zoom) * tile_size


def x_to_u(x: ColumnLike, grid_size: ColumnLike) -> Column:
    """Convert x in metres to a fractional grid column."""
    return (as_column(x) / WORLD_WIDTH_M + 0.5) * as_column(grid_size)


def y_to_v(y: ColumnLike, grid_size: ColumnLike) -> Column:
    """Convert y in metres to a fractional grid row. Row indices increase southward."""
    return (0.5 - as_column(y) / WORLD_WIDTH_M) * as_column(grid_size)


def segment_to_grid(grid_size: ColumnLike) -> dict[str, Column]:
    """Convert the segment endpoints ``x0``, ``y0`` and ``x1``, ``y1`` to fractional grid coordinates."""
    return {
        "u0": x_to_u("x0", grid_size),
        "v0": y_to_v("y0", grid_size),
        "u1": x_to_u("x1", grid_size),
        "v1": y_to_v("y1", grid_size),
    }


def cell_x(x: ColumnLike, grid_size: ColumnLike) -> Column:
    """Return the grid column containing x in metres, clamped to the grid."""
    return _clamp_to_grid(F.floor(x_to_u(x, grid_size)), grid_size)


def cell_y(y: ColumnLike, grid_size: ColumnLike) -> Column:
    """Return the grid row containing y in metres, clamped to the grid."""
    return _clamp_to_grid(F.floor(y_to_v(y, grid_size)), grid_size)


def u_to_x(u: ColumnLike, grid_size: ColumnLike) -> Column:
    """Convert a fractional grid column to x in metres. An integer maps to the cell's west edge."""
    return (as_column(u) / as_column(grid_size) - 0.5) * WORLD_WIDTH_M


def v_to_y(v: ColumnLike, grid_size: ColumnLike) -> Column:
    """Convert a fractional grid row to y in metres. An integer maps to the cell's north edge."""
    return (0.5 - as_column(v) / as_column(grid_size)) * WORLD_WIDTH_M


def cell_bounds(
    column: ColumnLike, row: ColumnLike, grid_size: ColumnLike
) -> dict[str, Column]:
    """Return a cell's bounding box in metres."""
    return {
        "xmin": u_to_x(column, grid_size),
        "ymin": v_to_y(as_column(row) + 1, grid_size),
        "xmax": u_to_x(as_column(column) + 1, grid_size),
        "ymax": v_to_y(row, grid_size),
    }


def pixel_m(zoom: ColumnLike, tile_size: int = TILE_SIZE) -> Column:
    """Return the pixel size in Web Mercator metres."""
    return F.lit(WORLD_WIDTH_M) / pixels_per_side(zoom, tile_size)


def block_index(cell_index: ColumnLike, block_size: int) -> Column:
    """Return the index of the block of ``block_size`` cells that contains a grid column or row."""
    return F.call_function("div", as_column(cell_index), F.lit(block_size)).cast("int")


def pixel_to_tile(tile_size: int = TILE_SIZE) -> dict[str, Column]:
    """Return the indices ``tx`` and ``ty`` of the tile containing the pixel ``gx``, ``gy``."""
    return {"tx": block_index("gx", tile_size), "ty": block_index("gy", tile_size)}


def ancestor_index(cell_index: ColumnLike, levels: ColumnLike) -> Column:
    """Return the grid column or row of a cell's ancestor after zooming out by ``levels``."""
    return F.call_function("shiftright", as_column(cell_index), as_column(levels))


def morton_code(column: ColumnLike, row: ColumnLike) -> Column:
    """Return a cell's Morton (Z-order) code. Parsing binary digits as base 4 spreads the bits for interleaving."""
    column_bits, row_bits = (
        F.conv(F.bin(as_column(index)), 4, 10).cast("long") for index in (column, row)
    )
    return row_bits * 2 + column_bits


def quadkey(code: ColumnLike, zoom: int) -> Column:
    """Format a Morton code as a quadkey, with one base-4 digit per zoom level."""
    return F.lpad(F.conv(as_column(code), 10, 4), zoom, "0")


def tile_name(zoom: ColumnLike, tx: ColumnLike, ty: ColumnLike) -> Column:
    """Format a tile name as ``tile_{zoom}_{tx}_{ty}``."""
    return F.concat_ws(
        "_", F.lit("tile"), as_column(zoom), as_column(tx), as_column(ty)
    )


def parse_tile_name(col_name: str) -> dict[str, Column]:
    """Parse ``zoom``, ``tx`` and ``ty`` from a tile name column. They are valid only where ``is_tile_name`` is true."""
    return {
        field: F.expr(
            f"try_cast(substring_index(substring_index({col_name}, '_', {position}), '_', -1) AS int)"
        )
        for position, field in enumerate(("zoom", "tx", "ty"), start=2)
    }


def is_tile_name(col_name: str) -> Column:
    """Check whether a column holds a well-formed tile name whose zoom and indices are in range."""
    zoom, tx, ty = parse_tile_name(col_name).values()
    return (
        F.col(col_name).rlike(_TILE_NAME_PATTERN)
        & (zoom <= MAX_ZOOM)
        & (F.greatest(tx, ty) < tiles_per_side(zoom))
    )


def _clamp_to_grid(cell_index: Column, grid_size: ColumnLike) -> Column:
    return F.least(F.greatest(cell_index, F.lit(0)), as_column(grid_size) - 1)
