"""Column expressions for longitudes, lattices and numeric text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. Excludes NaN, Infinity, hex and
# type suffixes that a float parser would otherwise accept.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_d(v: float) -> Column:
    """A double literal (plain Python floats can become decimals in SQL)."""
    return F.lit(v).cast("double")


def signed_lon(lon: Column | str) -> Column:
    """Longitude taken into [-180, 180) by whole turns: 235.125 -> -124.875."""
    return F.pmod(col_(lon) + lit_d(180.0), lit_d(360.0)) - lit_d(180.0)


def into_frame(lon: Column | str, west: Column | str) -> Column:
    """Longitude moved by whole turns into [west, west + 360)."""
    w = col_(west)
    return w + F.pmod(col_(lon) - w, lit_d(360.0))


def decimal_text(text: Column | str, as_type: str = "double") -> Column:
    """Text without surrounding white space read as a decimal number, else null."""
    t = F.regexp_replace(col_(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(as_type))


def fill_text_to_float(text: Column | str) -> Column:
    """A ``_FillValue`` attribute text read as a decimal and rounded to float32."""
    v = decimal_text(text, "double")
    return F.when(F.abs(v) < lit_d(3.4028235677973366e38), v.cast("float"))


def attr_value(attrs: Column | str, name: str) -> Column:
    """Value of the first attribute called exactly ``name`` in an attrs list."""
    hit = F.filter(col_(attrs), lambda a: a["name"] == F.lit(name))
    return F.get(hit, 0)["value"]


def attr_position(attrs: Column | str, name: str) -> Column:
    """0-based position of the first attribute called exactly ``name``, or null."""
    pos = F.array_position(F.transform(col_(attrs), lambda a: a["name"]), F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def is_missing(value: Column | str, fill: Column | str) -> Column:
    """True when a float32 value is NaN or equals the float32 fill value."""
    v = col_(value)
    return F.isnan(v) | (col_(fill) == v).eqNullSafe(True)


def clean_value(value: Column | str, fill: Column | str) -> Column:
    """The value with NaN and fill values turned into nulls."""
    v = col_(value)
    return F.when(~is_missing(v, fill), v)


def nearest_index(coord: Column, origin: Column, step: Column) -> Column:
    """Index of the lattice centre ``origin + i * step`` nearest ``coord``.

    Ties go to the larger coordinate (north or east) for either direction of
    the axis.
    """
    u = (coord - origin) / step
    return F.when(step > 0, F.floor(u + lit_d(0.5))).otherwise(F.ceil(u - lit_d(0.5)))
