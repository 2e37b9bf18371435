"""Exact deduplication by recipes of content-defined chunks, with built-ins only.

Texts are cut where their content says so, and each chunk is named by a digest. The distinct chunks
are brought together once, byte for byte, to verify that no digest names two of them; where one
does, they are numbered apart. Two texts are then equal exactly if their lists of identifiers are,
and only those short recipes are grouped and joined. No whole document is shuffled for that.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    explode,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from rimewatch.functions.values import record
from rimewatch.llm.documents import (
    DOC_KEY_COLS,
    WHITESPACE_PATTERN,
    VARIANT_COL,
    with_doc_key,
    dedup_sort_key,
    filter_kept_documents,
)
from rimewatch.partitioning.joins import broadcast_if_small, salted_join
from rimewatch.runtime import ScratchSpace, materialize

# One character per byte, so that a regular expression cuts all scripts alike.
_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingSettings:
    """A chunk ends where its last ``window`` bytes pass a test that one place in 2**window does.

    The test begins after ``min_bytes``, and a chunk never has more than ``max_bytes``. No setting
    changes which texts are equal, not even a short digest.
    """

    min_bytes: int = 768
    max_bytes: int = 4096
    window: int = 8
    digest_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """The UTF-8 bytes of a text as an array of chunks."""
        boundary = "".join(_one_bit_hash_pattern(place) for place in range(self.window))
        searched = f".{{{self.min_bytes},{self.max_bytes - self.window}}}?"
        pattern = f"(?s){searched}{boundary}|.{{1,{self.max_bytes}}}"
        parts = regexp_extract_all(
            decode(text.cast("binary"), _BYTE_ENCODING), lit(pattern), 0
        )
        return transform(parts, lambda part: encode(part, _BYTE_ENCODING))

    def digest(self, chunk: Column) -> Column:
        """The unverified name of a chunk."""
        return shiftrightunsigned(xxhash64(chunk), 64 - self.digest_bits)


def _one_bit_hash_pattern(place: int) -> str:
    """A character class with one of every two neighbouring byte values: a one-bit hash."""
    coins = hashlib.shake_128(bytes([place])).digest(128)
    return (
        "["
        + "".join(f"\\x{2 * pair + coin % 2:02x}" for pair, coin in enumerate(coins))
        + "]"
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Group the rows whose texts are equal once all ASCII white space is deleted.

    Each row gives ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's
    ``text_sha256``. The longest original text of a group is kept, then the smallest ``doc_id``,
    null last. Null, empty and blank texts form one group. Rows that repeat both id and text all
    count, and share their verdict.
    """
    return _mark_duplicates(docs, chunking).drop(VARIANT_COL)


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Exactly one row of each group of :func:`exact_duplicates`, with all its columns."""
    return filter_kept_documents(docs, _mark_duplicates(docs, chunking))


def _mark_duplicates(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    recipes = _build_chunk_signatures(docs, chunking)
    merit = record(shortness=-col("length"), seniority=dedup_sort_key())
    groups = recipes.groupBy("recipe").agg(
        F.min(merit)["seniority"].alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(recipes, groups, ["recipe"], "doc_id").select(
        *DOC_KEY_COLS,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (dedup_sort_key() == col("keeper")).alias("kept"),
        "text_sha256",
    )


def _build_chunk_signatures(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """A stored table with each row's ``recipe``: its chunks as digest and number under that."""
    text = col("text")
    texts = with_doc_key(docs).select(
        *DOC_KEY_COLS,
        length(text).alias("length"),
        regexp_replace(text, WHITESPACE_PATTERN, "").alias("text"),
    )
    described = texts.withColumn("text_sha256", sha2(text, 256))

    def identifier(chunk: Column) -> Column:
        return record(digest=chunking.digest(chunk), number=lit(0))

    recipe = transform(chunking.chunks(text), identifier)
    recipes = materialize(described.withColumn("recipe", recipe).drop("text"))
    with ScratchSpace() as scratch:
        distinct = texts.select(
            explode(chunking.chunks(text)).alias("chunk")
        ).distinct()
        named = distinct.groupBy(chunking.digest(col("chunk")).alias("digest")).count()
        ambiguous = scratch.store(named.filter(col("count") > 1).select("digest"))
        if ambiguous.isEmpty():
            return recipes
        return materialize(
            _resolve_digest_collisions(recipes, described, ambiguous, chunking, scratch)
        )


def _resolve_digest_collisions(
    recipes: DataFrame,
    texts: DataFrame,
    ambiguous: DataFrame,
    chunking: ChunkingSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Give different numbers to the different chunks that share one of the ambiguous digests."""
    chunks = posexplode(chunking.chunks(col("text"))).alias("place", "chunk")
    uses = scratch.store(
        texts.select("text_sha256", chunks)
        .withColumn("digest", chunking.digest(col("chunk")))
        .join(broadcast_if_small(ambiguous), "digest")
        .distinct()
    )
    number = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    numbers = (
        uses.select("digest", "chunk")
        .distinct()
        .select("chunk", number.alias("number"))
    )
    by_text = (
        salted_join(uses, numbers, ["chunk"], "text_sha256")
        .groupBy("text_sha256")
        .agg(map_from_entries(collect_list(struct("place", "number"))).alias("numbers"))
    )

    def renumbered(identifier: Column, place: Column) -> Column:
        return identifier.withField("number", coalesce(col("numbers")[place], lit(0)))

    return (
        salted_join(recipes, by_text, ["text_sha256"], "doc_id")
        .withColumn("recipe", transform("recipe", renumbered))
        .drop("numbers")
    )
