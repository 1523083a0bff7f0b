"""Investor records: name audit, contact standardisation and customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.codes import INSTITUTION, amount_band
from fundloom.functions.dates import date_to_int, whole_years_between

SYMBOLS = "[!#$%&*+=?,]"  # characters that make a name suspicious
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
AGE_LIMITS = (30, 40, 50, 60)  # upper limits of age bands 2..5 (band 1 is under 20)
FIRST_BIRTHDAY = "1800-01-01"  # earlier ones are placeholders
TENURE_LIMITS = (3, 6, 12, 36, 60)  # upper limits of tenure bands 2..6 in 30-day months (band 1 is under 1)


def name_reason(name: Column, cust_type: Column) -> Column:
    """First failing test of a trimmed name: 'short', 'symbol' or 'digit', else null."""
    n = F.trim(name)
    digit = F.when(cust_type == INSTITUTION, n.rlike("[0-9]{5}")).otherwise(n.rlike("[0-9]"))
    return (F.when(F.length(n) <= 1, "short").when(n.rlike(SYMBOLS), "symbol").when(digit, "digit"))


def audit_names(investors: DataFrame) -> DataFrame:
    r = investors.select("sk_invpty", "cust_name", name_reason(F.col("cust_name"), F.col("dk_cust_type")).alias("reason"))
    return r.filter(F.col("reason").isNotNull())


def standardise(investors: DataFrame) -> DataFrame:
    """Trimmed names, normalised mobiles and postcodes, upper-case IDs, yyyyMMdd birthdays."""
    name = F.regexp_replace("cust_name", "^[ 　]+|[ 　]+$", "")
    z = F.trim("zipcode")
    m = F.translate(F.col("mobile_phone"), FULL_WIDTH_DIGITS, "0123456789")
    m = F.regexp_replace(F.regexp_replace(m, "^[ 　]*\\+86", ""), "[ 　-]", "")
    return investors.select(
        "sk_invpty", name.alias("cust_name"),
        F.when((z == "") | (z == "000000"), F.lit(None)).otherwise(z).alias("zipcode"),
        F.when(m.rlike("^[0-9]{11}$"), m).alias("mobile"),
        F.upper(F.trim("idno")).alias("idno"),
        date_to_int(F.col("birthday")).alias("birthday_int"),
        F.coalesce(F.col("dk_cust_type"), F.lit("")).alias("dk_cust_type"))


def sex_of(idno: Column) -> Column:
    c = F.substring(idno, 17, 1)
    return (F.when((F.length(idno) == 18) & c.rlike("^[13579]$"), "M")
            .when((F.length(idno) == 18) & c.rlike("^[02468]$"), "F").otherwise("U"))


def age_band(birthday: Column, on: Column) -> Column:
    age = whole_years_between(birthday, on)
    unknown = birthday.isNull() | (birthday < F.lit(FIRST_BIRTHDAY).cast("date")) | (birthday > on)
    e = F.when(unknown, 0).when(age < 20, 1)
    for band, limit in enumerate(AGE_LIMITS, start=2):
        e = e.when(age <= limit, band)
    return e.otherwise(len(AGE_LIMITS) + 2)


def tenure_band(first_open: Column, on: Column) -> Column:
    months = F.datediff(on, first_open) / 30
    e = F.when(first_open.isNull(), 0).when(months < 1, 1)
    for band, limit in enumerate(TENURE_LIMITS, start=2):
        e = e.when(months <= limit, band)
    return e.otherwise(len(TENURE_LIMITS) + 2)


def value_band(value: Column) -> Column:
    return amount_band(value)
