"""Numeric parsing and growth arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Thousands separators, percent signs,
# masks such as '*' or '<5', 'NaN' and type suffixes such as '12d' do not match.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Parse trimmed text as a plain decimal number; anything else becomes null."""
    t = F.trim(_as_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by null, leaving every other value unchanged."""
    return F.nanvl(_as_col(c), F.lit(None).cast("double"))


def cagr(start: Column | str, end: Column | str, years: Column | int) -> Column:
    """Compound annual growth rate ``(end / start) ** (1 / years) - 1``.

    Null unless both prices are positive (and ``years`` is positive).
    """
    s, e = _as_col(start), _as_col(end)
    y = years if isinstance(years, Column) else F.lit(years)
    ok = (s > 0) & (e > 0) & (y > 0)
    return F.when(ok, F.pow(e / s, F.lit(1.0) / y) - F.lit(1.0))
