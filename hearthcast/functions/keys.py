"""Place-name keys.

Two normalisers exist on purpose. ``city_key`` is the matching key of the
panel, the matrices, the school index and the request lookups: it deletes
every character outside ``A-Z``, ``0-9`` and space. ``geo_key`` is the key of
the coordinate lookup: it turns those characters into spaces instead. The
two disagree on names such as ``Bruceville-Eddy`` (``BRUCEVILLEEDDY`` versus
``BRUCEVILLE EDDY``), which is why some cities cannot be placed on the map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _squeeze(c: Column) -> Column:
    # Collapse runs of spaces and strip them at both ends.
    return F.trim(F.regexp_replace(c, " +", " "))


def city_key(c: Column | str) -> Column:
    """Upper-case, delete characters outside A-Z, 0-9 and space, collapse and trim spaces.

    A null input gives ``''``. The result is idempotent.
    """
    c = _as_col(c)
    kept = F.regexp_replace(F.upper(c), "[^A-Z0-9 ]", "")
    return F.coalesce(_squeeze(kept), F.lit(""))


def geo_key(c: Column | str) -> Column:
    """Upper-case, turn characters outside A-Z, 0-9 and space into spaces, collapse and trim.

    A null input gives ``''``. The result is idempotent.
    """
    c = _as_col(c)
    spaced = F.regexp_replace(F.upper(c), "[^A-Z0-9 ]", " ")
    return F.coalesce(_squeeze(spaced), F.lit(""))


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(_as_col(c), r"(?U)^\s+|\s+$", "")


def has_text(c: Column | str) -> Column:
    """True when the text is non-null and holds a character that is not white space."""
    c = _as_col(c)
    return c.isNotNull() & c.rlike(r"(?U)\S")
