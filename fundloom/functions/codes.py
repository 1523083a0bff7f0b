"""Business codes and the expressions that read them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_STATUS = "0000"
OPEN_END = "9999-12-31"

# Trade types (standard dict_code values) and the business class each belongs to.
PURCHASE_TYPES = ("120", "122", "137", "139")
REDEMPTION_TYPES = ("124", "142")
DIVIDEND_TYPE = "143"
TRANSFER_IN_TYPES = ("127", "98")
TRANSFER_OUT_TYPES = ("128", "99")
SWITCH_IN_TYPE = "137"
SWITCH_OUT_TYPE = "138"
PLAN_OPEN_TYPE = "159"
PLAN_INSTALMENT_TYPE = "139"
PLAN_CANCEL_TYPE = "160"
PLAN_EVENT_TYPES = (PLAN_OPEN_TYPE, PLAN_CANCEL_TYPE)
MONEY_FUND = "04"
PERSON = "1"
INSTITUTION = "0"
CASH_BONUS = "1"
REINVEST_BONUS = "0"

# Upper limits of the amount bands 1..7; band 8 is everything above.
AMOUNT_BAND_LIMITS = (10_000, 50_000, 100_000, 200_000, 500_000, 1_000_000, 5_000_000)


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def is_success(status: str = "dk_saletran_status") -> Column:
    return F.col(status) == SUCCESS_STATUS


def share_class(col: str | Column = "dk_share_type") -> Column:
    """Share class as used in position keys: upper-cased and trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def trade_class(trade_type: Column) -> Column:
    """Business class of a standard trade type."""
    return (
        F.when(trade_type.isin(*PURCHASE_TYPES), "purchase")
        .when(trade_type.isin(*REDEMPTION_TYPES), "redemption")
        .when(trade_type == DIVIDEND_TYPE, "dividend")
        .when(trade_type.isin(*TRANSFER_IN_TYPES), "transfer_in")
        .when(trade_type.isin(*TRANSFER_OUT_TYPES), "transfer_out")
        .when(trade_type == SWITCH_OUT_TYPE, "switch_out")
        .when(trade_type.isin(*PLAN_EVENT_TYPES), "plan_event")
        .otherwise("other")
    )


def amount_band(value: Column) -> Column:
    """Band 1..8 by inclusive upper limits 10k, 50k, 100k, 200k, 500k, 1M, 5M."""
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for band, limit in enumerate(AMOUNT_BAND_LIMITS, start=1):
        expr = expr.when(value <= limit, F.lit(band))
    return expr.otherwise(F.lit(len(AMOUNT_BAND_LIMITS) + 1))


def wild_text(c: Column) -> Column:
    """True when a text rule value means "any": null, '*', '' or '-1'."""
    return c.isNull() | c.isin("*", "", "-1")


def wild_key(c: Column) -> Column:
    """True when a key rule value means "any": null or -1."""
    return c.isNull() | (c == -1)


def unwild_text(c: Column) -> Column:
    return F.when(~wild_text(c), c)


def unwild_key(c: Column) -> Column:
    return F.when(~wild_key(c), c)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month").cast("date")


def yyyymm(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("int")
