"""Convert floats from source files to exact IDs, prices and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.tables import MONEY, PRICE

# The smallest magnitude that overflows the price type.
NUMBER_LIMIT = 1e14

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def valid_number_or_null(column: str) -> Column:
    """Return the double in ``column``, or null if it is NaN or too large for a price or an ID."""
    return F.when(F.abs(column) < NUMBER_LIMIT, F.col(column))


def nan_to_null(column: str) -> Column:
    """Replace NaN in ``column`` with null."""
    return F.nanvl(column, F.lit(None))


def to_customer_id(column: str) -> Column:
    """Cast a float customer ID to bigint, truncating toward zero."""
    return valid_number_or_null(column).cast("bigint")


def to_price(column: str) -> Column:
    """Cast a double to a four-decimal price, rounding half away from zero; null on overflow."""
    return valid_number_or_null(column).try_cast(PRICE)


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum ``amount`` at full precision, then round the total to cents."""
    return round_to_cents(F.sum(amount))


def line_revenue(quantity: str = "quantity", price: str = "unitprice") -> Column:
    """Return the exact product of an integer quantity and a decimal price."""
    return F.col(quantity) * F.col(price)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or zero."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; null unless the entire string is valid, with no whitespace."""
    pattern = DECIMAL_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def exceeds_32_bits(column: str) -> Column:
    """Check whether a number, truncated toward zero, overflows INT. False for null and NaN."""
    value = nan_to_null(column)
    return F.coalesce((value <= -(2.0**31) - 1) | (value >= 2.0**31), F.lit(False))
