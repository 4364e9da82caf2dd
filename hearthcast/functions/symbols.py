"""Map symbols and report formats for predicted or realised growth rates.

A missing rate counts as 0 for every map symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour bands of the growth map: cut points (a cut value belongs to the band
# above it), then the colour and legend label of bands 1 to 7.
BAND_CUTS = (-0.05, 0.0, 0.02, 0.04, 0.06, 0.08)
BAND_COLORS = ("#4b6cb7", "#88a8d8", "#c7c7c7", "#fee08b", "#fdae61", "#f46d43", "#d73027")
BAND_LABELS = ("< −5%", "−5% to 0%", "0% to 2%", "2% to 4%", "4% to 6%", "6% to 8%", "≥ 8%")

# Gradient stops of the heat map: a rate takes the largest stop not above it
# (negatives take the first), with these colours.
STOPS = (0.0, 0.03, 0.06, 0.09, 0.12)
STOP_COLORS = ("#4575b4", "#91bfdb", "#ffffbf", "#fdae61", "#d73027")

# Marker radius: base plus a clamped multiple of the rate.
RADIUS_BASE = 6.0
RADIUS_SCALE = 200.0
RADIUS_MAX_EXTRA = 24.0


def _rate(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))


def growth_band(c: Column | str, cuts=BAND_CUTS) -> Column:
    """Band number 1..len(cuts)+1 of a rate."""
    x = _rate(c)
    expr = F.lit(len(cuts) + 1)
    for i in range(len(cuts) - 1, -1, -1):
        expr = F.when(x < F.lit(cuts[i]), F.lit(i + 1)).otherwise(expr)
    return expr.cast("int")


def _pick(index: Column, values) -> Column:
    # 1-based lookup into a fixed tuple of literals.
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def band_color(band: Column | str) -> Column:
    band = F.col(band) if isinstance(band, str) else band
    return _pick(band, BAND_COLORS)


def band_label(band: Column | str) -> Column:
    band = F.col(band) if isinstance(band, str) else band
    return _pick(band, BAND_LABELS)


def _stop_index(c: Column | str, stops=STOPS) -> Column:
    x = _rate(c)
    expr = F.lit(1)
    for i in range(1, len(stops)):
        expr = F.when(x >= F.lit(stops[i]), F.lit(i + 1)).otherwise(expr)
    return expr


def growth_stop(c: Column | str, stops=STOPS) -> Column:
    """Largest stop not above the rate; negatives take the first stop."""
    return _pick(_stop_index(c, stops), stops).cast("double")


def stop_color(c: Column | str, stops=STOPS, colors=STOP_COLORS) -> Column:
    """Colour of the stop of a rate."""
    return _pick(_stop_index(c, stops), colors)


def marker_radius(c: Column | str) -> Column:
    """``6 + min(24, max(0, 200 x))``."""
    x = _rate(c)
    extra = F.least(F.lit(RADIUS_MAX_EXTRA), F.greatest(F.lit(0.0), x * F.lit(RADIUS_SCALE)))
    return F.lit(RADIUS_BASE) + extra


def percent_text(c: Column | str, decimals: int = 2) -> Column:
    """``100 x`` rounded half away from zero, e.g. ``4.25%``; null gives ``N/A``."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.round(c * F.lit(100.0), decimals)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.format_string(f"%.{decimals}f", v), F.lit("%"))
    )


def whole_number_text(c: Column | str) -> Column:
    """Rounded half away from zero with ',' every three digits; null gives ``N/A``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_number(F.round(c, 0), 0))
