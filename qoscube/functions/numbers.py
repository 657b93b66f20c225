"""Exact number handling for KPI values.

Log fields are text.  An *integer* field is an optional minus sign followed by
ASCII digits whose value fits in 64 bits; anything else ("NaN", "12ms", "-",
padded text) is not an integer.  KPI ratios are rounded half-even to four
decimals on the exact fraction ``n / d`` using integer arithmetic, so results
do not depend on binary floating point or on the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text is an optional minus and digits that fit in a bigint."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def parse_integer(c) -> Column:
    """The text as bigint when it is an integer (see :func:`is_integer_text`), else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def integer_or_zero(c) -> Column:
    """The text as bigint, 0 when blank, null or not an integer."""
    return F.coalesce(parse_integer(c), F.lit(0).cast("bigint"))


def floor_div(a, b) -> Column:
    """Exact floor of a / b for integral (or decimal(38,0)) columns; null when b is 0.

    With b > 0, a - pmod(a, b) is an exact multiple of b, so the decimal
    division below has no remainder to round.  b < 0 is the mirror case.
    """
    a = _col(a).cast(WIDE)
    b = _col(b).cast(WIDE)
    sa = F.when(b < 0, -a).otherwise(a)
    sb = F.abs(b)
    return F.when(b != 0, ((sa - F.pmod(sa, sb)) / sb).cast(WIDE))


def ratio_half_even(n, d, places: int = 4) -> Column:
    """n / d rounded half-even to ``places`` decimals on the exact fraction, as double.

    With N = |n| * 10^places and D = |d|, t = floor(2N / D) tells the rounding:
    an even t means the remainder is below half (result t / 2); an odd t with a
    non-zero remainder of 2N / D means above half (result (t + 1) / 2); an odd
    t with no remainder is an exact tie, resolved to the even neighbour.  Null
    when d is 0 or either side is null.
    """
    n = _col(n).cast(WIDE)
    d = _col(d).cast(WIDE)
    scale = 10 ** places
    two_n = F.abs(n) * F.lit(2 * scale).cast(WIDE)
    den = F.abs(d)
    rem = F.pmod(two_n, den)
    t = ((two_n - rem) / den).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    lower = ((t - F.lit(1)) / two).cast(WIDE)
    q = (F.when(F.pmod(t, two) == 0, (t / two).cast(WIDE))
         .when(rem != 0, lower + 1)
         .when(F.pmod(lower, two) == 0, lower)
         .otherwise(lower + 1))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q).cast("double") / F.lit(float(scale)))


def round_half_up_mean(total, count) -> Column:
    """floor(total / count + 0.5) exactly, as bigint; null when count is 0."""
    t = _col(total).cast(WIDE)
    c = _col(count).cast(WIDE)
    return floor_div(t * 2 + c, c * 2).cast("bigint")
