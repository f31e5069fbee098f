"""Text cleaning and number parsing as JVM-side Column expressions.

Laboratory exports carry numbers as text: padded, in exponent form, or
replaced by markers such as ``ND`` or ``<LOQ``.  Everything here is a plain
``pyspark.sql.functions`` expression so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.  The same class text
# is valid in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters as a Python string, for names given as arguments.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.  Nothing else.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The seven required headers of a measurement sheet, in required order.
REQUIRED_HEADERS = ["Index", "Date", "Analyst", "Sample", "Units", "Level", "Notes"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces ...).

    ``btrim`` with an explicit character set: a character scan, no regex.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """A stored but empty cell ('') reads as missing."""
    c = _col(c)
    return F.when(c != "", c)


def finite_or_null(x: Column | str) -> Column:
    """NaN and +-infinity become null, so they can never pass or fail a check."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


# Characters a plain decimal number can contain.
NUMBER_CHARS = "0123456789eE.+-"


def number(c: Column | str) -> Column:
    """Parse a cell text as a finite double, or null.

    The text is trimmed of outer Unicode white space and must then be a plain
    decimal with optional sign and exponent (``DECIMAL_NUMBER``).  Markers
    such as ``ND``, ``<0.5``, ``1,5``, ``NaN``, ``inf``, ``1_000``, ``1d`` or
    ``9.1 ug/L`` give null, never zero.

    Over the characters ``0-9 e E . + -`` the double cast accepts exactly the
    strings of ``DECIMAL_NUMBER``, so a character check (``translate``)
    followed by ``try_cast`` decides the same without a regex per value.
    Overflow (``1e999``) casts to infinity and is turned into null.
    """
    t = trim_ws(c)
    only_number_chars = F.translate(t, NUMBER_CHARS, "") == ""
    v = F.when(only_number_chars, t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def normal_header(c: Column | str) -> Column:
    """Header text trimmed of outer white space and lower-cased, for matching."""
    return F.lower(trim_ws(c))


def with_numbers(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """``df`` projected to ``keep`` plus ``out = number(src)`` for each pair.

    The same rule as :func:`number`, laid out as consecutive projections
    (trimmed text, then cast, then finiteness) so that each step runs once
    per value; Catalyst keeps projections apart when merging them would
    repeat an expensive expression.
    """
    staged = df.select(*keep, *[trim_ws(src).alias(f"_t_{out}") for out, src in columns.items()])
    staged = staged.select(
        *keep,
        *[
            F.when(F.translate(f"_t_{out}", NUMBER_CHARS, "") == "", F.col(f"_t_{out}").try_cast("double")).alias(f"_v_{out}")
            for out in columns
        ],
    )
    return staged.select(
        *keep,
        *[F.when(F.abs(f"_v_{out}") != F.lit(float("inf")), F.col(f"_v_{out}")).alias(out) for out in columns],
    )
