"""Whole-number parsing, money in cents and integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: an optional '-' followed by ASCII digits only.
WHOLE_NUMBER = r"^-?[0-9]+\z"


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Strict whole-number parse: NULL for anything but ``-?[0-9]+`` or on overflow.

    Spark's own cast trims spaces and accepts '+', so the pattern guards it.
    """
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def whole_number_double(text: Column) -> Column:
    """A strict whole number read as a double."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("double"))


def cents(money: Column) -> Column:
    """Money with two decimals as exact integer cents, so sums do not drift."""
    return F.round(money * 100).cast("bigint")


def from_cents(total_cents: Column) -> Column:
    return (total_cents / F.lit(100.0)).cast("double")


def math_columns(gold: Column, seed: int = 7) -> dict[str, Column]:
    """Times ten in 64 bits, remainder with the dividend's sign, division
    rounded toward zero, a fractional ratio and a random integer 0..9."""
    return {
        "times_ten": gold.cast("bigint") * 10,
        "rem": (gold % 2).cast("int"),
        "half": ((gold - gold % 2) / 2).cast("int"),
        "ratio": gold.cast("double") / 1000.0,
        "dice": F.floor(F.rand(seed) * 10).cast("int"),
    }
