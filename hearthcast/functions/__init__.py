"""Column expressions shared by the operators."""

from hearthcast.functions.keys import city_key, geo_key, trim_unicode
from hearthcast.functions.numbers import cagr, nan_to_null, parse_decimal
from hearthcast.functions.symbols import (
    BAND_COLORS,
    BAND_CUTS,
    BAND_LABELS,
    STOP_COLORS,
    STOPS,
    growth_band,
    growth_stop,
    marker_radius,
    band_color,
    band_label,
    stop_color,
)

__all__ = [
    "city_key",
    "geo_key",
    "trim_unicode",
    "cagr",
    "nan_to_null",
    "parse_decimal",
    "BAND_COLORS",
    "BAND_CUTS",
    "BAND_LABELS",
    "STOP_COLORS",
    "STOPS",
    "growth_band",
    "growth_stop",
    "marker_radius",
    "band_color",
    "band_label",
    "stop_color",
]
