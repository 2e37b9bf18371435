"""Null-safe joins, salted joins for skewed keys, and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rimewatch.functions.values import all_of, total
from rimewatch.runtime import SKEW_SETTING, task_count

MAX_BROADCAST_BYTES = 64_000_000

# Approximate size of a number or a short key in a hash table.
_BYTES_PER_CELL = 16
_MAX_HASHED_ROWS = 2_000_000
_SALT = "_salt"
_STREAM_SALTS = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return total(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    payload_bytes = zero = lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    return coalesce(payload_bytes, zero) + _BYTES_PER_CELL


def is_broadcastable(table: DataFrame, row_count: int | None = None) -> bool:
    """Return whether the table's estimated size is within the broadcast limit.

    Passing ``row_count`` avoids a scan, but assumes the table holds only numbers and short keys.
    """
    if row_count is None:
        size_bytes = (
            table.agg(F.sum(_estimate_bytes(struct("*"), table.schema))).first()[0] or 0
        )
    else:
        size_bytes = row_count * len(table.columns) * _BYTES_PER_CELL
    return size_bytes <= MAX_BROADCAST_BYTES


def enable_skew_join_optimization(rows: DataFrame) -> DataFrame:
    """Enable skew join optimization even if it adds a shuffle, unless the session disables it."""
    conf = rows.sparkSession.conf
    conf.set(SKEW_SETTING, conf.get(SKEW_SETTING, "true"))
    return rows


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table passes :func:`is_broadcastable`.

    A larger table uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(table)
        if is_broadcastable(table, row_count)
        else enable_skew_join_optimization(table)
    )


def hint_hash_join_if_bounded(table: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join on a table with unique keys to avoid sorting the other side.

    A hash table cannot spill, so the hint is omitted if a shuffle partition could get too large.
    """
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        table.hint("shuffle_hash")
        if max_rows <= num_partitions * _MAX_HASHED_ROWS
        else table
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Run :func:`null_safe_join` with a salt hashed from ``salt_by`` to spread hot keys over tasks.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add
    no overhead, but the keys of ``rows`` are scanned twice. A stream cannot be scanned twice, so it
    uses a small fixed number of salts and replicates the whole lookup table for each.
    """
    num_salts = _STREAM_SALTS if rows.isStreaming else task_count(rows.sparkSession)
    salted = rows.withColumn(_SALT, pmod(xxhash64(salt_by), num_salts).cast("int"))
    if rows.isStreaming:
        replicated = lookup.withColumn(_SALT, explode(lit(list(range(num_salts)))))
    else:
        replicated = null_safe_join(
            salted.select(*keys, _SALT).distinct(), lookup, keys, "inner"
        )
    return null_safe_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast join a materialized lookup table, or use :func:`salted_join` if it is too large."""
    if is_broadcastable(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, salt_by, how)
