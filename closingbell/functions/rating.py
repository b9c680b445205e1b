"""The trade rating: a trade's price against the close of its trade day.

The rated amount is the price paid (``book_value``) of a filled trade or the
order price (``ask_price``) of an open one; the ratio is that amount over the
day's close in double arithmetic.  The labels are output data and must match
to the character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.text import NOT_AVAILABLE, parse_number

# Labels of a filled trade ("true") and of an open order ("false"), by ratio
# band: 0.9 < r < 1, 0.7 < r <= 0.9 and r > 1.  The first and fourth end in a
# space and the second holds one backslash, as stored by the original system.
FILLED_LABELS = (
    "good deal 10 percent ",
    "a bit risky decision (short sell \\?) (almost 30 percent drop)",
    "bad decision!!",
)
OPEN_LABELS = (
    "expect to fall 10 percent ",
    "planning to short it (almost 30 percent drop)",
    "what r u doing",
)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rated_amount(fullfilled: str | Column, book_value: str | Column, ask_price: str | Column) -> Column:
    """book_value of a filled trade, ask_price of an open order, else NULL."""
    flag = _c(fullfilled)
    return F.when(flag == "true", _c(book_value)).when(flag == "false", _c(ask_price))


def _bands(ratio: Column, labels: tuple[str, str, str]) -> Column:
    return (
        F.when((ratio > 0.9) & (ratio < 1.0), F.lit(labels[0]))
        .when((ratio > 0.7) & (ratio <= 0.9), F.lit(labels[1]))
        .when(ratio > 1.0, F.lit(labels[2]))
        .otherwise(F.lit(NOT_AVAILABLE))
    )


def rating(
    fullfilled: str | Column,
    book_value: str | Column,
    ask_price: str | Column,
    close: str | Column,
) -> Column:
    """The rating label, or NULL when the trade cannot be rated.

    NULL: no close (no bar that day), an amount or close that is not a number,
    or a flag other than exactly "true" / "false".  IEEE semantics are written
    out, because Spark compares NaN as the largest double and refuses to
    divide by zero: a positive amount over a zero close is +infinity (the top
    band), 0/0 or any NaN is "N/A", a negative amount over zero is -infinity.
    """
    flag = _c(fullfilled)
    amount = parse_number(rated_amount(flag, book_value, ask_price))
    close_num = parse_number(close)
    negative_zero = F.trim(_c(close)).startswith("-")
    ratio = F.try_divide(amount, close_num)

    def labelled(labels: tuple[str, str, str]) -> Column:
        to_infinity = ((amount > 0) & ~negative_zero) | ((amount < 0) & negative_zero)
        return (
            F.when(F.isnan(amount) | F.isnan(close_num), F.lit(NOT_AVAILABLE))
            .when(close_num == 0, F.when(to_infinity, F.lit(labels[2])).otherwise(F.lit(NOT_AVAILABLE)))
            .when(F.isnan(ratio), F.lit(NOT_AVAILABLE))
            .otherwise(_bands(ratio, labels))
        )

    return (
        F.when(amount.isNull() | close_num.isNull(), F.lit(None).cast("string"))
        .when(flag == "true", labelled(FILLED_LABELS))
        .when(flag == "false", labelled(OPEN_LABELS))
    )
