"""Amount parsing, currency detection and fixed-rate conversion as column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.numbers import to_money
from tidyledger.functions.text import col_, trim_space

MONEY = "decimal(18,2)"
RATE = "decimal(18,8)"

_SYMBOLS = "$€£¥"
_DECIMAL_COMMA_TAIL = r",([0-9]{1,2})\z"
_PLAIN_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def amount_body(amount: Column | str) -> Column:
    """The raw amount without outer white space and without any currency symbol."""
    return F.translate(trim_space(amount), _SYMBOLS, "")


def is_wrapped(body: Column | str) -> Column:
    """True when the value is wrapped in parentheses (a negative amount)."""
    body = col_(body)
    return (F.length(body) >= 2) & body.startswith("(") & body.endswith(")")


def unwrap(body: Column | str) -> Column:
    """The value inside wrapping parentheses, or the value itself."""
    body = col_(body)
    return F.when(is_wrapped(body), F.substr(body, F.lit(2), F.length(body) - 2)).otherwise(body)


def plain_number_text(inner: Column | str) -> Column:
    """Drop grouping marks and turn a decimal comma into a dot.

    A last comma followed by one or two digits is the decimal mark and dots
    are then grouping; otherwise every comma is grouping.
    """
    inner = col_(inner)
    decimal_comma = F.regexp_replace(F.regexp_replace(inner, r"\.", ""), _DECIMAL_COMMA_TAIL, ".$1")
    return F.when(inner.rlike(_DECIMAL_COMMA_TAIL), decimal_comma).otherwise(F.regexp_replace(inner, ",", ""))


def number_value(text: Column | str, negative: Column) -> Column:
    """An optionally signed plain number as ``decimal(18,2)`` (half away from zero), negated if asked."""
    text = col_(text)
    value = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))
    return F.when(negative, -value).otherwise(value)


def parse_amount(amount: Column | str) -> Column:
    """Parse raw amount text into an exact ``decimal(18,2)``.

    Outer white space and every currency symbol are removed, and a value
    wrapped in parentheses is negated.  A last comma followed by one or two
    digits is the decimal mark (dots are then grouping); otherwise commas are
    grouping.  What remains must be a plain signed number, else NULL.  The value
    is rounded half away from zero to cents and is NULL if it does not fit.
    Table-wide jobs use :func:`with_amount_numeric`, which evaluates each step once.
    """
    body = amount_body(amount)
    return number_value(plain_number_text(unwrap(body)), is_wrapped(body))


def with_amount_numeric(df: DataFrame, amount: str = "amount", out: str = "amount_numeric") -> DataFrame:
    """Add ``out`` = :func:`parse_amount` of ``amount``, one projection per step.

    Each intermediate is referenced more than once, so the optimizer keeps the
    projections apart and every regular expression runs once per row.
    """
    staged = df.withColumn("_amt_body", amount_body(amount))
    staged = staged.withColumns({"_amt_neg": is_wrapped("_amt_body"), "_amt_inner": unwrap("_amt_body")})
    staged = staged.withColumn("_amt_text", plain_number_text("_amt_inner"))
    staged = staged.withColumn(out, number_value("_amt_text", F.col("_amt_neg")))
    return staged.drop("_amt_body", "_amt_neg", "_amt_inner", "_amt_text")


def detect_currency(
    amount: Column | str,
    code: Column | str,
    symbols: Mapping[str, str] | None = None,
    default: str = "USD",
) -> Column:
    """Currency from the untrimmed amount's first character, else the upper-cased code, else ``default``."""
    symbols = rules.CURRENCY_SYMBOLS if symbols is None else symbols
    amount, code = col_(amount), col_(code)
    first = F.substring(amount, 1, 1)
    out = None
    for symbol, iso in symbols.items():
        out = (F.when if out is None else out.when)(first == symbol, F.lit(iso))
    has_code = code.isNotNull() & (code != "")
    out = (F.when if out is None else out.when)(has_code, F.upper(code))
    return out.otherwise(F.lit(default))


def rate_map(rates: Mapping[str, Decimal]) -> Column:
    """A literal ``map<string, decimal(18,8)>`` of rates."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast(RATE)) for k, v in rates.items()))


def fixed_rate(currency: Column | str, rates: Mapping[str, Decimal] | None = None) -> Column:
    """USD value of one unit of ``currency``; codes not in ``rates`` convert at 1."""
    rates = rules.FIXED_USD_RATES if rates is None else rates
    return F.coalesce(F.try_element_at(rate_map(rates), col_(currency)), F.lit(1).cast(RATE))


def convert_fixed(amount: Column | str, currency: Column | str, rates: Mapping[str, Decimal] | None = None) -> Column:
    """``amount * rate`` rounded once, half away from zero, to ``decimal(18,2)``."""
    return to_money(col_(amount).cast(MONEY) * fixed_rate(currency, rates))


def amount_notation(amount: Column | str) -> Column:
    """Label the notation of a raw amount, first matching rule on the untrimmed value."""
    a = col_(amount)
    first = F.substring(a, 1, 1)
    return (
        F.when(first == "$", "USD Symbol")
        .when(first == "€", "EUR Symbol")
        .when(first == "£", "GBP Symbol")
        .when(first == "¥", "JPY Symbol")
        .when(a.contains(","), "Contains Comma")
        .when(a.startswith("("), "Negative (Parentheses)")
        .when(a.rlike(r"^[0-9.]+\z"), "Clean Numeric")
        .otherwise("Other Format")
    )
