"""Coercion of raw cells.  Coercion never fails: anything that is not a
well-formed value becomes NULL, and it happens before any row is filtered.

Every check here is a plain string expression (trim, translate, compare)
followed by a cast, with no regular expression: a cleaning pass evaluates
these per cell on every line, so they are kept cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# White space around a cell (the characters of the regular-expression class \s).
_SPACE = " \t\n\r\f\u000b"
_DIGITS = "0123456789"

# What may remain of a plain number once its ASCII digits are removed: an
# optional leading sign and an optional decimal point.
_NUMBER_REST = ["", ".", "+", "-", "+.", "-."]

# The two time layouts found in the sheets, neither with a zone, written as
# shapes: every ASCII digit of the text replaced by '0'.
_ISO_SHAPE = "0000-00-00 00:00:00"     # YYYY-MM-DD HH:MM:SS
_US_SHAPE = "00/00/0000 00:00"         # MM/DD/YYYY HH:MM


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def decimal_from_text(c: Column, dtype: DataType) -> Column:
    """Text → exact decimal, or NULL unless the text is a plain number:
    optional white space, optional sign, ASCII digits, and optionally a point
    followed by more digits.

    The decimal cast alone also takes ``1e5``, ``.5``, ``5.`` and non-ASCII
    digits, so those are ruled out first: the text minus its digits must be a
    sign and/or a point, and the point may neither open nor close the number.
    NaN, blanks and ``1,5`` become NULL, as do values too large for
    ``dtype``; extra fraction digits round half up.
    """
    t = _trimmed(c)
    rest = F.translate(t, _DIGITS, "")
    plain = (rest.isin(_NUMBER_REST) & ~t.endswith(".") & ~t.startswith(".")
             & ~t.startswith("+.") & ~t.startswith("-."))
    return F.when(plain, t.try_cast(dtype))


def decimal_from_value(c: Column, dtype: DataType) -> Column:
    """A typed number (for example a double from the live feed) → decimal.

    NaN and infinities become NULL, as do values too large for ``dtype``.
    """
    return c.try_cast(dtype)


def timestamp_from_text(c: Column) -> Column:
    """Invoice time text → ``timestamp_ntz``.

    Accepts ``YYYY-MM-DD HH:MM:SS`` and ``MM/DD/YYYY HH:MM``; impossible dates
    such as ``2010-13-45 25:61:00`` or ``00/00/0000 00:00`` and any other text
    become NULL.  The layout test compares the text's digit shape with the
    two templates; the cast then rejects impossible values.
    """
    shape = F.translate(c, _DIGITS, "0" * len(_DIGITS))
    us_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2),
                         F.lit("-"), F.substring(c, 4, 2), F.lit(" "),
                         F.substring(c, 12, 5), F.lit(":00"))
    return (F.when(shape == _ISO_SHAPE, c.try_cast("timestamp_ntz"))
            .when(shape == _US_SHAPE, us_as_iso.try_cast("timestamp_ntz")))


def customer_id_text(c: Column) -> Column:
    """Normalized customer id: white space around it and one trailing ``.0``
    (left by a spreadsheet that stored the number as a float) are not part of
    the id, and an empty result is NULL (an anonymous sale)."""
    t = _trimmed(c)
    core = F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)
    return F.when(core != "", core)
