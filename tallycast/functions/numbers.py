"""Safe division, exact rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(30,0)"


def total(amount: Column | str) -> Column:
    """Sum `amount` in its own numeric type, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float | None = None
) -> Column:
    """Divide as doubles, returning `otherwise` where the result is undefined."""
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return (
        quotient if otherwise is None else F.coalesce(quotient, F.lit(float(otherwise)))
    )


def rounded_quotient(numerator: Column, count: Column) -> Column:
    """Divide an integer or decimal by a count and round to an integer with half-even rounding.

    Rounding uses the exact remainder, so a quotient very close to a half is never treated as a tie.
    Returns null if the count is 0.
    """
    count = F.when(count > 0, count.cast("decimal(20,0)"))
    remainder = F.pmod(numerator, count)
    floor = ((numerator - remainder) / count).cast(_INTEGER_DECIMAL_TYPE)
    round_up = (remainder * 2 > count) | ((remainder * 2 == count) & (floor % 2 != 0))
    return floor + round_up.cast("int")


def percent(part: Column, whole: Column, digits: int | None = None) -> Column:
    """Return 100 * part / whole, or null if `whole` is 0. `digits` rounds exactly for counts."""
    if digits is None:
        return safe_divide(part.cast("double") * 100, whole)
    scaled = rounded_quotient(part.cast("decimal(20,0)") * 10 ** (digits + 2), whole)
    return scaled.cast("double") / 10**digits


def format_thousands(number: Column, digits: int = 0) -> Column:
    """Format with thousands separators, half-even rounding and no negative zero, e.g. '12,346'."""
    return F.format_number(F.bround(number, digits), digits)


def format_currency(amount: Column) -> Column:
    """Format an amount as whole dollars, e.g. '$12,346' or '$-1,200'."""
    return F.concat(F.lit("$"), format_thousands(amount))


def format_percent(percentage: Column, digits: int = 1) -> Column:
    """Format a percentage, e.g. '1,234.5%'."""
    return F.concat(format_thousands(percentage, digits), F.lit("%"))
