"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(col: Column | str) -> Column:
    """A label compared without case or outer white space: trimmed, lower-cased."""
    return F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\r\x0b\f")))


def split_keep_inner(col: Column | str, pattern: str) -> Column:
    """Split like Java's ``String.split(pattern)``.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, a string without a match gives itself (so an empty string gives
    one empty token) and a string made only of separators gives none.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, pattern, -1)
    # 1-based position, counted from the end, of the last non-empty token.
    from_end = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def string_columns(name: Column, parent: Column) -> dict[str, Column]:
    """Upper case, prefix and substring tests, equality, concatenation, split."""
    return {
        "upper_name": F.upper(name),
        "starts_ka": name.startswith("Ka"),
        "has_ka": name.contains("ka"),
        "same_parent": name == parent,
        "label": F.concat(parent, F.lit("/"), name),
        "first_word": F.split(name, " ", 2).getItem(0),
    }
