"""Extract the main text of web pages by removing site-level boilerplate.

Each block element is hashed together with its descendants. Spark counts the pages per host that
contain each hash, and frequent subtrees are removed as site templates. Subtrees that rotate through
the same position on nearly all pages, such as ads, are removed too. Frequency counts cannot detect
non-repeating boilerplate, such as reader comments, or any boilerplate on a host with one or two
pages. That content is removed only if the markup identifies it.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    explode,
    inline,
    lower,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from claimspan.llm.joins import alias_columns, salted_lookup
from claimspan.llm.page_outline import MainText, Outline
from claimspan.llm.shipping import SelfContainedBroadcast
from claimspan.llm.texts import map_texts, iter_texts
from claimspan.operators.keys import union_by_name
from claimspan.runtime import checkpoint, checkpoint_to_parquet

HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
# At 16 bytes per template, this caps the broadcast at 64 MB.
MAX_BROADCAST_SUBTREES = 4_000_000
MAIN_TEXT_SCHEMA = "text string, template_chars long, markup_chars long"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and share of a host's distinct pages for a subtree to count as a template.

    Articles often quote each other, so stricter thresholds apply inside an ``<article>``.
    Rotating subtrees need only ``turn_share`` each, provided they reach ``strict_share`` combined.
    Outside articles, a subtree at the same position on ``section_pages`` pages qualifies regardless
    of share, because each section of a large host may have its own layout.
    """

    pages: int = 3
    share: float = 0.5
    strict_pages: int = 5
    strict_share: float = 0.8
    turn_share: float = 0.005
    section_pages: int = 100


def host_key(url: Column) -> Column:
    """Hash the URL's host name, ignoring case and port. Return null if there is no host."""
    host = lower(regexp_extract(url, HOST, 1))
    return when(host != "", xxhash64(host))


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per ``host`` and template ``subtree``, with its most frequent ``place``.

    All pages are scanned and deduplicated per host by story (title, headline and dominant text).
    This prevents an article served under many URLs from being classified as a template, even if
    the surrounding content varies. The number of templates per host is not capped.
    """
    return _count_templates(_hash_pages(pages), thresholds)


def _hash_pages(pages: DataFrame) -> DataFrame:
    """Compute ``host``, ``version``, ``story`` and ``subtrees`` for each page that has a host."""

    def hash_chunk(chunk: list[str]) -> Iterable[tuple]:
        return zip(
            *((outline.story(), outline.subtrees()) for outline in map(Outline, chunk))
        )

    schema = "story long, subtrees array<struct<subtree: long, in_article: boolean, place: long>>"
    outline = map_texts(col("html"), hash_chunk, schema).alias("outline")
    pages_with_host = pages.select("html", *alias_columns(_page_key())).dropna(
        subset="host"
    )
    page_hashes = pages_with_host.select(*_page_key(), outline).select(
        *_page_key(), "outline.*"
    )
    return checkpoint_to_parquet(page_hashes, "subtrees").filter(size("subtrees") > 0)


def _page_key() -> dict[str, Column]:
    """Return the page join key. Host and markup determine what is removed, regardless of page ID."""
    return {"host": host_key(col("url")), "version": xxhash64("html")}


def _count_templates(
    page_hashes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    distinct_pages = page_hashes.groupBy("host", "story").agg(
        F.max("subtrees").alias("subtrees")
    )
    frequent_subtrees = checkpoint(
        distinct_pages.select("host", inline("subtrees"))
        .groupBy("host", "subtree", "in_article", "place")
        .count()
        .groupBy("host", "subtree", "in_article")
        .agg(
            F.sum("count").alias("pages"),
            F.max(struct("count", "place")).alias("usual"),
        )
        .filter(col("pages") >= thresholds.pages)
    )
    host_page_counts = page_hashes.groupBy("host").agg(
        count_distinct("story").alias("host_pages")
    )
    share = col("pages") / col("host_pages")
    position_window = Window.partitionBy("host", "in_article", "usual.place")
    rotating_count = F.sum(when(share < thresholds.share, col("usual.count"))).over(
        position_window
    )
    subtree_stats = (
        salted_lookup(frequent_subtrees, host_page_counts, ["host"], ["subtree"])
        .filter(share >= thresholds.turn_share)
        .withColumn("place_share", rotating_count / col("host_pages"))
    )
    is_template = when(
        col("in_article"),
        (col("pages") >= thresholds.strict_pages) & (share >= thresholds.strict_share),
    ).otherwise(
        (share >= thresholds.share) | (col("place_share") >= thresholds.strict_share)
    )
    is_section_template = ~col("in_article") & (
        col("usual.count") >= thresholds.section_pages
    )
    template_dfs = [
        subtree_stats.filter(is_template),
        frequent_subtrees.filter(is_section_template),
    ]
    return union_by_name(
        [df.select("host", "subtree", "usual.place") for df in template_dfs]
    ).distinct()


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_column: str = "page_id",
    max_broadcast: int = MAX_BROADCAST_SUBTREES,
) -> DataFrame:
    """Return each row's ID, its ``url`` and the main ``text`` extracted from its full ``html``.

    ``template_chars`` and ``markup_chars`` count the characters removed by each of the two steps.
    ``templates`` defaults to those found in ``pages``. Each page looks up only its own subtrees.
    Up to ``max_broadcast`` templates are broadcast, which avoids shuffling the pages. Above that,
    subtrees are joined to the templates and the hits are joined back to each page.

    Character references are decoded, whitespace is collapsed and blocks are joined in page order
    with a single space. Null or empty HTML yields empty text. Pages without a host match no
    templates. Duplicate rows are counted once but all returned, and null IDs are preserved. Other
    columns are ignored, and empty input yields an empty result.
    """
    get_page_hashes = cache(partial(_hash_pages, pages))
    if templates is None:
        templates = _count_templates(get_page_hashes(), TemplateThresholds())
    templates = checkpoint(templates)
    keyed_pages = pages.select(
        col(id_column).alias("page"), "url", "html", *alias_columns(_page_key())
    )
    if templates.count() <= max_broadcast:
        cleaned = keyed_pages.withColumn("main", _clean_by_lookup(templates))
    else:
        hits = _template_hits(get_page_hashes(), templates)
        joined = salted_lookup(keyed_pages, hits, list(_page_key()), ["page", "url"])
        clean_udf = arrow_udf(_clean_by_hits, MAIN_TEXT_SCHEMA)
        cleaned = joined.withColumn(
            "main", clean_udf(col("html").cast("string"), "hits")
        )
    return cleaned.select(col("page").alias(id_column), "url", "main.*")


def _clean_by_lookup(templates: DataFrame) -> Column:
    """Extract main text, matching subtrees against the broadcast templates by binary search."""
    sorted_templates = (
        templates.selectExpr("host ^ subtree AS key", "place").toArrow().sort_by("key")
    )
    lookup = SelfContainedBroadcast(
        templates.sparkSession,
        [column.to_numpy() for column in sorted_templates.columns],
    )

    def find_hits(outline: Outline, host: int | None) -> dict[int, int]:
        keys, positions = lookup.value
        if host is None or not len(keys):
            return {}
        subtrees = np.array([subtree for subtree, *_ in outline.subtrees()], np.int64)
        indices = keys.searchsorted(subtrees ^ host) % len(keys)
        is_hit = keys[indices] == subtrees ^ host
        return dict(zip(subtrees[is_hit].tolist(), positions[indices[is_hit]].tolist()))

    @arrow_udf(MAIN_TEXT_SCHEMA)
    def clean(pages: pa.Array, hosts: pa.Array) -> pa.Array:
        pairs = zip(map(Outline, iter_texts(pages)), hosts.to_pylist())
        return _to_struct_array(
            outline.main_text(find_hits(outline, host)) for outline, host in pairs
        )

    return clean(col("html").cast("string"), "host")


def _template_hits(page_hashes: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect each page's template subtrees, salting the join to handle skew from common ones."""
    page_subtrees = page_hashes.select(
        *_page_key(), explode("subtrees.subtree").alias("subtree")
    ).distinct()
    matched = salted_lookup(
        page_subtrees, templates, ["host", "subtree"], ["version"]
    ).dropna(subset="place")
    hits = map_from_entries(collect_list(struct("subtree", "place")))
    return matched.groupBy(*_page_key()).agg(hits.alias("hits"))


def _clean_by_hits(pages: pa.Array, hits: pa.Array) -> pa.Array:
    pairs = zip(map(Outline, iter_texts(pages)), hits)
    return _to_struct_array(
        outline.main_text(dict(page_hits.as_py() or ())) for outline, page_hits in pairs
    )


def _to_struct_array(texts: Iterable[MainText]) -> pa.Array:
    return pa.array(
        texts, pa.struct(zip(MainText._fields, [pa.string(), pa.int64(), pa.int64()]))
    )
