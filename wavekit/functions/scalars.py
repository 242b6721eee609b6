"""Scalar Column expressions used throughout the report.

Every helper returns a Column built from ``pyspark.sql.functions``, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of registry names and headers: every
# character Python's str.isspace() accepts, i.e. the Unicode White_Space set
# plus the four ASCII information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _c(col: Column | str) -> Column:
    return col_of(col) if isinstance(col, str) else col


def col_of(name: str) -> Column:
    """Reference a column by its exact name, even with spaces, dots or '%'."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_header(name: str) -> str:
    """Strip surrounding white space from a header, as ``str.strip`` does."""
    return name.strip(WHITESPACE)


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into NULL and leave every other value alone."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def round_half_even(col: Column | str) -> Column:
    """Round to a whole number with ties to the even neighbour (10.5 -> 10).

    NaN and NULL both give NULL.
    """
    return F.bround(nan_to_null(col), 0)


def stratum_prefix(col: Column | str) -> Column:
    """Text before the first '-' of a stratum; the whole text without one.

    Nothing is trimmed, and a missing stratum becomes the text 'nan', the way
    the survey tool's export spells a missing value.
    """
    return F.substring_index(F.coalesce(_c(col).cast("string"), F.lit("nan")), "-", 1)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tab, no-break space)."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def cell_key(region: Column | str, urbanity: Column | str, outlet_type: Column | str) -> Column:
    """'<region> <urbanity> <outlet type>'; NULL when any part is NULL."""
    return F.concat(_c(region), F.lit(" "), _c(urbanity), F.lit(" "), _c(outlet_type))


def growth_ratio(current: Column | str, previous: Column | str) -> Column:
    """current / previous - 1 as a fraction; NULL for a zero or NULL previous."""
    return F.try_divide(_c(current), _c(previous)) - F.lit(1.0)


def relative_difference(a: Column | str, b: Column | str) -> Column:
    """(a / b - 1) * 100; NULL when b is zero or either side is NULL."""
    return (F.try_divide(_c(a), _c(b)) - F.lit(1.0)) * F.lit(100.0)


def share_percent(part: Column | str, total: Column | str) -> Column:
    """part / total * 100; NULL when the total is zero."""
    return F.try_divide(_c(part), _c(total)) * F.lit(100.0)


def comparison_label(a: str, b: str) -> str:
    """Label of the comparison of measure a with measure b."""
    return f"{a} vs {b}"


def relative_label(a: str, b: str) -> str:
    """Label of the percentage comparison of measure a with measure b."""
    return "% " + comparison_label(a, b)


def decimal_text(col: Column | str) -> Column:
    """Plain decimal text of a double that parses back to the same value.

    Spark prints very small and very large doubles in exponent form
    (``5.0E-4``); for those the point is moved within the same digits.  Other
    values keep Spark's shortest round-trip text.
    """
    text = _c(col).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", ""), "0+$", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    fraction = F.substr(whole, exponent + 2)
    large = F.concat(sign, F.substr(whole, F.lit(1), exponent + 1), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)
