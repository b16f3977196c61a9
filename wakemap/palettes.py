"""Colour palettes for scaled density, and fixed ramps for raw counts."""

import re
from dataclasses import dataclass
from itertools import pairwise

HEX_COLOUR_PATTERN = "#[0-9a-fA-F]{6}"
MAX_COLOUR_INDEX = 255

# Preset map styles: colour stops keyed by count, from 0 to 100.
RAMPS = {
    "blue": {
        0: "#f7fbff",
        5: "#deebf7",
        26: "#c6dbef",
        39: "#9ecae1",
        52: "#6baed6",
        65: "#4292c6",
        78: "#2171b5",
        90: "#08519c",
        100: "#08306b",
    },
    "dark": {0: "#0a0a0a", 25: "#28283c", 50: "#505078", 75: "#a0a0c8", 100: "#ffffff"},
    "light": {
        0: "#ffffff",
        25: "#c8a078",
        50: "#785028",
        75: "#3c2814",
        100: "#000000",
    },
}


@dataclass(frozen=True)
class Palette:
    """Evenly spaced colours from low to high density, with opacity ranging from ``min_alpha`` to ``max_alpha``."""

    colours: tuple[str, ...]
    min_alpha: int = 51
    max_alpha: int = 255

    def __post_init__(self):
        if len(self.colours) < 2 or not all(
            re.fullmatch(HEX_COLOUR_PATTERN, colour) for colour in self.colours
        ):
            raise ValueError(
                f"a palette needs two or more colours written #rrggbb, not {self.colours}"
            )
        if not (0 <= self.min_alpha <= 255 and 0 <= self.max_alpha <= 255):
            raise ValueError("a palette's alphas must lie in 0..255")

    def steps(self) -> list[bytes]:
        """Return the RGBA value for each colour index."""
        stops = {
            index * MAX_COLOUR_INDEX: bytes.fromhex(colour[1:])
            for index, colour in enumerate(self.colours)
        }
        colours = _interpolate_stops(stops)[:: len(self.colours) - 1]
        alphas = _interpolate_stops(
            {0: bytes([self.min_alpha]), MAX_COLOUR_INDEX: bytes([self.max_alpha])}
        )
        return [colour + alpha for colour, alpha in zip(colours, alphas, strict=True)]


PALETTES = {
    "ocean": Palette(
        ("#10294a", "#1f4f8a", "#4a7cc2", "#8aa5d0", "#c6cfdf", "#ffffff")
    ),
    **{name: Palette(tuple(stops.values())) for name, stops in RAMPS.items()},
}
DEFAULT_PALETTE = PALETTES["ocean"]


def expand_ramp(stops: dict[int, str]) -> list[bytes]:
    """Return the RGBA value for each count of a ramp, which is transparent at 0 and opaque at its other stops."""
    return _interpolate_stops(
        {
            count: bytes.fromhex(rgb[1:] + ("ff" if count else "00"))
            for count, rgb in stops.items()
        }
    )


def _interpolate_stops(stops: dict[int, bytes]) -> list[bytes]:
    """Linearly interpolate the channels at every integer from the first stop to the last, rounding down."""
    interpolated = [
        bytes(
            (a * (high - pos) + b * (pos - low)) // (high - low)
            for a, b in zip(stops[low], stops[high], strict=True)
        )
        for low, high in pairwise(sorted(stops))
        for pos in range(low, high)
    ]
    return [*interpolated, stops[max(stops)]]
