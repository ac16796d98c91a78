"""IPv4 addresses as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of ASCII digits; each group is range-checked below.
_DOTTED = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z"


def ip_to_long(ip: Column) -> Column:
    """Fold ``a.b.c.d`` into ``a*2^24 + b*2^16 + c*2^8 + d``.

    NULL for NULL, empty or anything that is not exactly four decimal parts
    of 0 to 255. Pure column arithmetic, so it runs inside whole-stage codegen.
    """
    parts = [F.regexp_extract(ip, _DOTTED, i).try_cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(_DOTTED)
    for p in parts:
        valid = valid & p.isNotNull() & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)
