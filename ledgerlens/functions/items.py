"""Item shape rules and the seeded item generator, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal id 0..99: one digit, or two digits without a leading zero.
ID_PATTERN = "\\A(0|[1-9][0-9]?)\\z"


def valid_id(item_id: Column) -> Column:
    return F.coalesce(item_id.rlike(ID_PATTERN), F.lit(False))


def valid_item(name: Column, item_id: Column) -> Column:
    """True when id is a plain decimal 0..99 and name is 'name' + id."""
    return valid_id(item_id) & F.coalesce(name == F.concat(F.lit("name"), item_id), F.lit(False))


def invalid_reason(name: Column, item_id: Column) -> Column:
    """First failing check, or null for a valid item."""
    return (
        F.when(item_id.isNull(), F.lit("null_id"))
        .when(~valid_id(item_id), F.lit("bad_id"))
        .when(name.isNull(), F.lit("null_name"))
        .when(name != F.concat(F.lit("name"), item_id), F.lit("name_mismatch"))
    )


def seeded_item_id(seed: Column | int, seq: Column) -> Column:
    """Deterministic id in 0..99 from ``(seed, seq)`` alone.

    xxhash64 of the pair is uniform over 64 bits; ``pmod`` by 100 is uniform up
    to a bias below 1e-17. The value depends on nothing but the two inputs, so
    any partitioning or row order gives the same ids.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("bigint")
    return F.pmod(F.xxhash64(seed_col, seq.cast("bigint")), F.lit(100)).cast("int")
