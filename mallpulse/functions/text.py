"""Column expressions for names, typed costs and quantities.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed digits, with an optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optionally signed digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """The form under which names are compared: trailing spaces removed, lower case.

    Leading spaces, accents and Unicode composition are kept as typed.
    """
    return F.lower(F.rtrim(_col(c)))


def strip_space(c) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def cost_text(c) -> Column:
    """Cost text with every '$' and ',' removed and surrounding white space trimmed."""
    return strip_space(F.regexp_replace(_col(c), r"[$,]", ""))


def parse_cost(c) -> Column:
    """Typed cost text as decimal(10,5), or NULL when it cannot be read.

    '$1,299.99' reads as 1299.99 and '12,50' as 1250.  Values round half up to
    five places; anything of 100000 or more in absolute value is NULL.
    """
    t = cost_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(10,5)"))


def parse_amount(c) -> Column:
    """Typed cost text as an unbounded decimal(38,5) amount, for spend figures."""
    t = cost_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,5)"))


def cost_status(c) -> Column:
    """'ok', 'null' (no text) or 'bad' (text that does not read as a cost)."""
    return (F.when(_col(c).isNull(), F.lit("null"))
            .when(parse_cost(c).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def parse_quantity(c) -> Column:
    """Quantity text as a 32-bit integer, or NULL when it cannot be read."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def quantity_status(c) -> Column:
    """'ok', 'null' (no text) or 'bad' (anything else)."""
    return (F.when(_col(c).isNull(), F.lit("null"))
            .when(parse_quantity(c).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def trimmed_length(c) -> Column:
    """Length in code points after removing trailing spaces."""
    return F.char_length(F.rtrim(_col(c)))
