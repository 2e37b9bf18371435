"""Encode documents as SentencePiece ids and decode them back to text, without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from rimewatch.llm.piece_transducer import PieceTransducer
from rimewatch.llm.vocabularies import read_vocabulary
from rimewatch.llm.words import text_slices, use_small_batches

_LISTS_PER_BATCH = 512


@dataclass(frozen=True)
class PieceCodec:
    """Applies a compiled SentencePiece model to DataFrame columns.

    Each input row produces one output row, regardless of its other columns. Output columns
    overwrite input columns with the same name.
    """

    transducer: PieceTransducer

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Compile the ``.model`` file at ``path``."""
        return cls(PieceTransducer(read_vocabulary(spark, path)))

    def encode(self, docs_df: DataFrame, column: str = "text") -> DataFrame:
        """Encode the full text and add ``piece_ids``, ``n_pieces`` and ``lossless`` columns.

        Null and empty texts produce no ids, and control piece names are treated as plain text.
        ``lossless`` comes from a round-trip check. It is false if the normaliser alters the text,
        e.g. a literal U+2581 decodes as a space.
        """
        transducer = self.transducer

        @arrow_udf("struct<ids: array<int>, lossless: boolean>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                ids = transducer.encode(texts)
                lossless = pc.equal(transducer.decode(ids), texts.fill_null(""))
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

        use_small_batches(docs_df.sparkSession)
        ids = col("piece_ids.ids")
        lossless = col("piece_ids.lossless")
        return docs_df.withColumn("piece_ids", encode_udf(column)).withColumns(
            {"piece_ids": ids, "n_pieces": size(ids).cast("long"), "lossless": lossless}
        )

    def decode(self, df: DataFrame, column: str = "piece_ids") -> DataFrame:
        """Add a ``decoded`` text column. Null arrays and control ids decode to empty strings."""
        transducer = self.transducer

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for start in range(0, len(ids), _LISTS_PER_BATCH):
                    yield transducer.decode(ids.slice(start, _LISTS_PER_BATCH))

        use_small_batches(df.sparkSession)
        return df.withColumn("decoded", decode_udf(column))
