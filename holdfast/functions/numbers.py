"""Safe arithmetic, rounding and display formatting."""

PRECISION_DIGITS = 9
TOLERANCE = 10.0**-PRECISION_DIGITS


def finite_or_null(column: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({column}) < double('inf'), {column}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Multiplying first leaves a single inexact operation, so ties still round correctly.
    """
    return f"try_divide(100 * ({part}), {total})"


def round_half_up(column: str, digits: int) -> str:
    """Round a computed double half up, first removing floating-point error that could hide a tie."""
    return f"round(round({column}, {PRECISION_DIGITS}), {digits})"


def format_dollars(column: str) -> str:
    """Format as whole dollars with thousands separators, e.g. '$12,345', rounding half to even."""
    return f"concat('$', format_number(bround(round({column}, 6), 0), 0))"
