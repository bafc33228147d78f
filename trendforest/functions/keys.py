"""Join keys shared by the outcome and exposure sides.

An outcome key is ``"<year>, <state>, <location>"`` in lower case.  The location is the
location name cut before its first white-space character other than a plain space, so a note
after a tab or a non-breaking space (``"Lake County\t(split 1987)"``) is dropped while plain
spaces, trailing ones included, stay.  The exposure key always appends `` county`` to the
county name and trims nothing, so parishes, boroughs, cities and census areas never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters that end a location name: every character Python's str.isspace
# accepts except the plain space (tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, next line, no-break space, Ogham space mark, en quad to
# hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space).
NOTE_SEPARATORS = (
    r"\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
LOCATION_PATTERN = "^([^" + NOTE_SEPARATORS + "]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_part(location) -> Column:
    """Lower-cased location name up to its first note separator; NULL when that is empty."""
    cut = F.regexp_extract(F.lower(_col(location)), LOCATION_PATTERN, 1)
    return F.nullif(cut, F.lit(""))


def location_key(region, location) -> Column:
    """``"<region>, <location>"`` in lower case; NULL if either part is missing or empty."""
    return F.concat(F.lower(_col(region)), F.lit(", "), location_part(location))


def period_key(year, key) -> Column:
    """Prefix a location key with the year: ``"1990, ohio, lake county"``."""
    return F.concat(_col(year).cast("string"), F.lit(", "), _col(key))


def exposure_key(year, state, county, suffix: str = " county") -> Column:
    """The exposure side's key: year text, lower-cased state and county, and the suffix.

    Nothing is trimmed, so a county stored as ``"Falebrook "`` gives ``"falebrook  county"``.
    """
    return F.concat(
        _col(year).cast("string"),
        F.lit(", "),
        F.lower(_col(state)),
        F.lit(", "),
        F.lower(_col(county)),
        F.lit(suffix),
    )
