"""Content-based hash keys that are deterministic across runs and partitionings.

All of them distinguish null from the empty string and are safe from delimiter collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, xxhash64
from pyspark.sql.types import StructField


def fingerprint(names: Sequence[str]) -> Column:
    """Compute a fast 128-bit hash to shuffle and compare instead of the named columns."""
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in names)
    hex_hashes = (f"lpad(hex(xxhash64({seed}, {fields})), 16, '0')" for seed in (1, 2))
    return expr(f"unhex(concat({', '.join(hex_hashes)}))")


def content_digest(names: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent digest that is sensitive to duplicates."""
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in names)
    return expr(f"concat(count(*), ':', sum(CAST(xxhash64({fields}) AS decimal(20))))")


def wide_row_hash(fields: Sequence[StructField]) -> Column:
    """Compute a 64-bit hash of any number of columns.

    Columns of the same type are hashed as one array, so codegen emits a loop. Hashing dozens of
    columns individually would generate a method that is very slow to compile.
    """
    columns_by_type: dict[str, list[Column]] = {}
    for field in fields:
        column = col(f"`{field.name.replace('`', '``')}`")
        columns_by_type.setdefault(field.dataType.simpleString(), []).append(column)
        columns_by_type.setdefault("boolean", []).append(column.isNull())
    return xxhash64(*map(array, columns_by_type.values()))


def public_id(names: Sequence[str]) -> Column:
    """Hash string columns to a 32-hex-digit SHA-256 prefix that other tools can reproduce."""
    fields = ", ".join(
        f"string(coalesce(octet_length(`{name}`), -1)), `{name}`" for name in names
    )
    return expr(f"left(sha2(concat_ws(':', {fields}), 256), 32)")
