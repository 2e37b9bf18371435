"""Extract the main text of web pages by removing site templates (Gibson, Punera and Tomkins 2005).

The first pass hashes the subtrees of every page and counts them per host. The second pass removes
subtrees that recur across many pages of the same host. Only digests are shuffled, unless the
combined templates of all hosts are too large to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from rimewatch.llm.page_layout import Page
from rimewatch.llm.words import row_slices
from rimewatch.partitioning.joins import lookup_join
from rimewatch.runtime import ScratchSpace, materialize, ensure_parallelism

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_SUBTREES_TYPE = pa.list_(
    pa.struct([("digest", pa.int64()), ("in_article", pa.bool_())])
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least ``min_pages`` pages and ``min_share`` of its host's pages.
    Articles are often quoted or syndicated, so the stricter ``article_pages`` and ``article_share``
    apply inside an ``article`` element. Pages with the same main text are counted once.
    """

    min_pages: int = 3
    min_share: float = 0.5
    article_pages: int = 8
    article_share: float = 0.9


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    df = pages.select("page_id", "url", host.alias("host"), col("html").cast("binary"))
    return ensure_parallelism(df, ["page_id"], pages)


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for html in batch["html"].to_pylist():
        yield Page((html or b"").decode("utf-8-sig", "replace"))


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "html"):
        subtrees, texts = zip(
            *((page.subtrees(), page.main_text()) for page in _parse_pages(batch))
        )
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": [xxhash.xxh128_digest(text.encode()) for text in texts],
                "subtrees": pa.array(subtrees, _SUBTREES_TYPE),
            }
        )


def find_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return a materialized table of ``host`` and ``template``, the digests of recurring subtrees.

    Hosts without a template are omitted. Regardless of page count, a template's size is bounded by
    the host's average number of digests per page divided by the required share.
    """
    schema = "host string, content binary, subtrees array<struct<digest:long, in_article:boolean>>"
    pages_with_host = _with_host(pages).filter(isnotnull("host")).select("host", "html")
    subtree_count = col("count")
    host_pages = col("host_pages")
    min_count = when(
        col("in_article"),
        greatest(lit(thresholds.article_pages), thresholds.article_share * host_pages),
    ).otherwise(greatest(lit(thresholds.min_pages), thresholds.min_share * host_pages))
    with ScratchSpace() as scratch:
        distinct_pages = scratch.store(
            pages_with_host.mapInArrow(_hash_subtrees, schema)
            .groupBy("host", "content")
            .agg(F.min("subtrees").alias("subtrees"))
            .drop("content")
        )
        host_page_counts = scratch.store(
            distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
        )
        recurring_subtrees = (
            distinct_pages.select("host", inline("subtrees"))
            .groupBy("host", "digest", "in_article")
            .count()
            .filter(
                subtree_count >= min(thresholds.min_pages, thresholds.article_pages)
            )
        )
        return materialize(
            lookup_join(recurring_subtrees, host_page_counts, ["host"], "digest")
            .filter(subtree_count >= min_count)
            .groupBy("host")
            .agg(collect_list("digest").alias("template"))
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return the main ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined with a single space, HTML entities are decoded and ASCII whitespace is
    collapsed. Null HTML yields empty text. A page without a host has no template, so only
    boilerplate identified by its markup is removed. Duplicate rows are preserved. ``templates`` may
    come from an earlier crawl and defaults to :func:`find_site_templates` applied to ``pages``.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "html"):
            page_templates = (
                set(template or ()) for template in batch["template"].to_pylist()
            )
            texts = [
                page.main_text(template)
                for page, template in zip(_parse_pages(batch), page_templates)
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, "string")
            )

    templates = find_site_templates(pages) if templates is None else templates
    schema = pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return (
        lookup_join(_with_host(pages), templates, ["host"], "page_id")
        .mapInArrow(extract_text, schema)
        .withColumn("n_chars", length("text").cast("long"))
    )
