"""Lossless row encoding that reduces shuffle size.

Shuffle compression is row-oriented, so measurements and names take several times the space they do
in Parquet. Low-precision decimals are bit-packed as fixed-point integers, and strings are
dictionary-encoded. Any value that cannot be encoded losslessly is shuffled unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    rint,
    shiftleft,
    shiftright,
    when,
)

from rimewatch.functions.values import total
from rimewatch.partitioning.joins import is_broadcastable
from rimewatch.runtime import checkpoint

# Probes report up to three decimal places. Values are encoded as thousandths, three per long.
_SCALE = 1000.0
_CODES_PER_WORD = 3
_BITS_PER_CODE = 21
_OFFSET = 2 ** (_BITS_PER_CODE - 1)


@dataclass(frozen=True)
class Packing:
    """A table's encoding: the double columns to bit-pack and a dictionary per string column."""

    numbers: Sequence[str]
    texts: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, rows: DataFrame) -> "Packing":
        """Build the encoding, skipping string columns whose dictionary is too large to broadcast."""
        dictionaries = {}
        for name in (name for name, dtype in rows.dtypes if dtype == "string"):
            dictionary = rows.select(col(name).alias("_text")).dropna().distinct()
            dictionary = checkpoint(
                dictionary.withColumn(
                    _code_column_name(name), monotonically_increasing_id()
                )
            )
            if is_broadcastable(dictionary):
                dictionaries[name] = broadcast(dictionary)
        return cls(
            [name for name, dtype in rows.dtypes if dtype == "double"], dictionaries
        )

    @property
    def _words(self) -> dict[str, tuple[str, ...]]:
        return {
            f"_word_{i}": names
            for i, names in enumerate(batched(self.numbers, _CODES_PER_WORD))
        }

    def pack(self, rows: DataFrame) -> DataFrame:
        """Add the encoded columns and null out each original value that was encoded."""
        for name, dictionary in self.texts.items():
            rows = rows.join(dictionary, col(name) == col("_text"), "left").drop(
                "_text"
            )
            rows = rows.withColumn(
                name, when(isnull(_code_column_name(name)), col(name))
            )
        words = {
            word: total(
                shiftleft(col(_code_column_name(name)) + _OFFSET, _BITS_PER_CODE * slot)
                for slot, name in enumerate(names)
            )
            for word, names in self._words.items()
        }
        unencoded = {
            name: when(col(_code_column_name(name)) == 0, col(name))
            for name in self.numbers
        }
        codes = {
            _code_column_name(name): _encode_fixed_point(col(name))
            for name in self.numbers
        }
        return rows.withColumns(codes).withColumns(words | unencoded).drop(*codes)

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Decode the output of :meth:`pack` without a shuffle."""
        decoded = {}
        for word, names in self._words.items():
            for slot, name in enumerate(names):
                code = (
                    shiftright(word, _BITS_PER_CODE * slot).bitwiseAND(
                        2**_BITS_PER_CODE - 1
                    )
                    - _OFFSET
                )
                decoded[name] = when(code != 0, code / _SCALE).otherwise(col(name))
        rows = rows.withColumns(decoded).drop(*self._words)
        for name, dictionary in self.texts.items():
            rows = rows.join(dictionary, _code_column_name(name), "left")
            rows = rows.withColumn(name, coalesce("_text", name)).drop(
                "_text", _code_column_name(name)
            )
        return rows


def _code_column_name(name: str) -> str:
    return f"_code_{name}"


def _encode_fixed_point(value: Column) -> Column:
    """Encode a value as a fixed-point integer, or return 0 if it cannot be encoded losslessly.

    Zero itself therefore stays unencoded, which preserves its sign.
    """
    code = rint(value * _SCALE)
    is_encodable = (F.abs(code) < _OFFSET) & (code / _SCALE == value)
    return when(is_encodable, code).otherwise(0.0).cast("long")
