"""Map density to colour. Channels are interpolated with integer arithmetic to avoid floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import ColumnLike, as_column
from wakemap.palettes import MAX_COLOUR_INDEX, expand_ramp

# Prevents floating-point error from pushing a value exactly on a bin boundary into the lower bin.
_STEP_TOLERANCE = 1e-9


def log_share(value: ColumnLike, scale: ColumnLike) -> Column:
    """Normalise ``value`` logarithmically over the range 0 to ``scale``, capped at 1."""
    return F.least(F.log1p(as_column(value)) / F.log1p(as_column(scale)), F.lit(1.0))


def linear_share(value: ColumnLike, scale: ColumnLike) -> Column:
    """Normalise ``value`` linearly over the range 0 to ``scale``, capped at 1."""
    return F.least(as_column(value) / as_column(scale), F.lit(1.0))


def colour_index(fraction: Column) -> Column:
    """Quantise a fraction between 0 and 1 to one of 256 palette indices."""
    return F.least(
        F.floor(fraction * (MAX_COLOUR_INDEX + 1) + _STEP_TOLERANCE),
        F.lit(MAX_COLOUR_INDEX),
    ).cast("int")


def palette_channels(
    colours: ColumnLike, min_alpha: ColumnLike, max_alpha: ColumnLike, index: ColumnLike
) -> dict[str, Column]:
    """Interpolate ``red``, ``green``, ``blue`` and ``alpha`` at ``index``, given evenly spaced ``#rrggbb`` stops."""
    colours, index = as_column(colours), as_column(index)
    position = index * (F.size(colours) - 1)
    lower_stop = F.least(_floor_div(position), F.size(colours) - 2)
    channels = {}
    for name, hex_start in (("red", 2), ("green", 4), ("blue", 6)):
        low, high = (
            F.conv(F.substring(colours[stop], hex_start, 2), 16, 10).cast("int")
            for stop in (lower_stop, lower_stop + 1)
        )
        channels[name] = _interpolate_channel(
            low, high, position - lower_stop * MAX_COLOUR_INDEX
        )
    return {
        **channels,
        "alpha": _interpolate_channel(
            as_column(min_alpha), as_column(max_alpha), index
        ),
    }


def ramp_colour(count: ColumnLike, stops: dict[int, str]) -> Column:
    """Map a count to ``#rrggbbaa`` on a colour ramp that is transparent at 0, clamping to the last stop."""
    lookup_table = " ".join(f"#{rgba.hex()}" for rgba in expand_ramp(stops))
    return F.split(F.lit(lookup_table), " ")[
        F.least(as_column(count), F.lit(max(stops))).cast("int")
    ]


def _interpolate_channel(low: Column, high: Column, weight: Column) -> Column:
    return _floor_div(low * (MAX_COLOUR_INDEX - weight) + high * weight)


def _floor_div(numerator: Column) -> Column:
    return F.call_function("div", numerator, F.lit(MAX_COLOUR_INDEX)).cast("int")
