"""Near-duplicate detection via a self-join on the Jaccard similarity of word n-grams.

1. Documents with identical n-gram sets are deduplicated to one representative.
2. Representatives are shuffled into LSH buckets by their MinHash band hashes. The smallest id in a
   bucket is its anchor. Similar texts collide in many bands under the same anchor, so shuffling a
   text once per anchor instead of once per band avoids most of the shuffle volume.
3. Each anchor's members are split into bounded blocks. One task verifies each pair of blocks (a
   tile) on the full n-gram sets and returns link counts and a spanning forest instead of all pairs.
4. The spanning forests are merged into clusters.

Counting links among many distinct near-duplicates takes quadratic time, but the work is distributed
across executors and no task holds more than two blocks in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimspan.llm.components import component_roots
from claimspan.llm.joins import (
    join_as_struct,
    document_key,
    unique_column_name,
    alias_columns,
    salted_lookup,
    with_group_totals,
)
from claimspan.llm.minhash import (
    Banding,
    band_hashes,
    choose_banding,
    gram_sets,
    intersection_sizes,
)
from claimspan.llm.texts import iter_chunks, map_texts, iter_texts
from claimspan.runtime import checkpoint, repartition_across_cores

KEY = ["doc_id", "version"]
TILE = ["anchor", "low_block", "high_block"]
LINK_COLUMNS = ["doc_id", "version", "n_links", "lowest_id", "lowest_version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Texts are linked when their similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``. ``block_texts`` and ``block_grams`` control
    task size and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_grams: int = 1_000_000


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    doc_id: int
    version: int
    copies: int
    earlier_anchors: list[int]
    grams: np.ndarray


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other similar rows) per row.

    A cluster is a connected component of linked documents, and ``class_id`` is its smallest id.
    Words are split on whitespace and compared case-insensitively. A text shorter than one n-gram
    matches only its duplicates. A null or blank text has no links and forms a singleton cluster;
    a row with a null id has no links and a null ``class_id``. Repeated rows count as duplicates.
    Different texts with the same id are linked only if they are similar, so two clusters may share
    a ``class_id``. Other columns are ignored, and empty input returns an empty result.
    """
    clusters = _cluster_documents(docs, similarity, id_column, text_column)
    return clusters.selectExpr("doc_id", "root.doc_id AS class_id", "n_links")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each cluster to the single row with the smallest id, preserving all columns.

    Unlinked documents, including blank texts, and all rows with a null id are kept. Ties between
    similar texts that share the smallest id are broken by the smallest text hash.
    """
    key = document_key(id_column, text_column)
    match_column = unique_column_name(docs, "found")
    clusters = _cluster_documents(docs, similarity, id_column, text_column)
    duplicates = clusters.filter(struct(*KEY) != col("root")).select(*KEY)
    version = unique_column_name(docs, "version")
    has_id = key["doc_id"].isNotNull()
    keyed = docs.filter(has_id).withColumn(version, key["version"])
    retained = join_as_struct(
        keyed, duplicates, {**key, "version": col(version)}, match_column, "left_anti"
    )
    return (
        retained.dropDuplicates([id_column, version])
        .drop(version)
        .union(docs.filter(~has_id))
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's key, the smallest key in its cluster as ``root``, and its link count."""
    texts = docs.select(
        *alias_columns(document_key(id_column, text_column)),
        col(text_column).alias("text"),
    )
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    banding = choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    signature = map_texts(
        when(col("doc_id").isNotNull(), col("text")),
        partial(_compute_signatures, similarity.words, banding),
        "digest binary, n_grams int, buckets array<long>",
    )
    signatures = checkpoint(
        texts.select(*KEY, signature.alias("sketch")).select(*KEY, "sketch.*")
    )
    representatives = checkpoint(
        signatures.filter("n_grams > 0")
        .groupBy("digest", "n_grams")
        .agg(F.min(struct(*KEY, "buckets")).alias("first"), count("*").alias("copies"))
        .select("digest", "n_grams", "copies", "first.*")
    )
    tiles = repartition_across_cores(
        _build_tiles(_find_candidates(representatives), texts, similarity), *TILE
    ).sortWithinPartitions(*TILE)
    schema = ", ".join(f"{column} long" for column in LINK_COLUMNS)
    links = checkpoint(tiles.mapInArrow(partial(_verify_tiles, similarity), schema))

    forest = links.selectExpr(
        "struct(doc_id, version) AS node",
        "struct(lowest_id AS doc_id, lowest_version AS version) AS lower",
    )
    roots = component_roots(forest.filter("lower < node")).select("node.*", "root")
    root_or_self = "coalesce(root, struct(doc_id, version)) AS root"
    clusters_by_digest = (
        representatives.join(
            links.groupBy(*KEY).agg(F.sum("n_links").alias("n_links")), KEY, "left"
        )
        .join(roots, KEY, "left")
        .selectExpr(
            "digest", root_or_self, "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
    )
    return salted_lookup(
        signatures.select(*KEY, "digest"), clusters_by_digest, ["digest"], KEY
    ).selectExpr(*KEY, root_or_self, "coalesce(n_links, 0) AS n_links")


def _compute_signatures(
    words: int, banding: Banding, texts: list[str]
) -> tuple[list, list, list]:
    ngram_sets = gram_sets(texts, words)
    digests = [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in ngram_sets]
    return (
        digests,
        [len(ngrams) for ngrams in ngram_sets],
        list(band_hashes(ngram_sets, banding)),
    )


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return representatives that share an LSH bucket, with the ``anchors`` of those buckets."""
    banded = representatives.select("doc_id", explode("buckets").alias("bucket"))
    anchor = F.min("doc_id").alias("anchor")
    collisions = with_group_totals(banded, ["bucket"], ["doc_id"], [anchor], min_rows=2)
    anchors = collisions.groupBy("doc_id").agg(collect_set("anchor").alias("anchors"))
    return checkpoint(
        representatives.select(*KEY, "copies", "n_grams").join(anchors, "doc_id")
    )


def _build_tiles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign candidates to blocks per anchor and replicate each text to all of its block's tiles."""
    memberships = candidates.withColumn("anchor", explode("anchors"))
    memberships = with_group_totals(
        memberships, ["anchor"], KEY, [F.sum("n_grams").alias("group_grams")]
    )
    load_factor = greatest(
        col("group_rows") / similarity.block_texts,
        col("group_grams") / similarity.block_grams,
    )
    n_blocks = least(ceil(load_factor), col("group_rows"))
    return (
        memberships.join(texts, KEY)
        .withColumn("block", pmod(xxhash64(*KEY), n_blocks))
        .withColumn("other_block", explode(sequence(lit(0), n_blocks - 1)))
        .selectExpr(
            "anchor",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
            "block",
            *KEY,
            "copies",
            "filter(anchors, other -> other < anchor) AS earlier_anchors",
            "text",
        )
    )


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[_TileMember]:
    for batch in batches:
        tiles = zip(*(batch[column].to_pylist() for column in TILE))
        metadata = [batch[column].to_pylist() for column in _TileMember._fields[1:-1]]
        chunks = iter_chunks(iter_texts(batch["text"]))
        ngram_sets = (ngrams for chunk in chunks for ngrams in gram_sets(chunk, words))
        yield from map(_TileMember, tiles, *metadata, ngram_sets)


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(_iter_tile_members(batches, similarity.words), attrgetter("tile"))
    deduplicated = ({(m.doc_id, m.version): m for m in members} for _, members in tiles)
    links = (
        _verify_tile([tile[k] for k in sorted(tile)], similarity.threshold)
        for tile in deduplicated
    )
    for chunk in iter_chunks(links, attrgetter("size")):
        yield pa.record_batch(list(np.concatenate(chunk, axis=1)), names=LINK_COLUMNS)


def _verify_tile(members: Sequence[_TileMember], threshold: float) -> np.ndarray:
    """Compute ``LINK_COLUMNS`` for a tile's linked members. ``members`` must be sorted by id."""
    tiles, block, doc_id, version, copies, earlier_anchors, ngram_sets = zip(*members)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    intersections = intersection_sizes(ngram_sets)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    np.fill_diagonal(adjacency, False)

    # Count each pair only once: under its smallest shared anchor, in the tile for its two blocks.
    earlier_overlap = intersection_sizes(
        [np.array(anchors, np.int64) for anchors in earlier_anchors]
    )
    _, low_block, high_block = tiles[0]
    count_mask = (
        adjacency
        & (earlier_overlap == 0)
        & (np.add.outer(block, block) == low_block + high_block)
    )
    root_keys = np.take([doc_id, version], _connected_components(adjacency), axis=1)
    return np.array([doc_id, version, count_mask @ np.array(copies), *root_keys])[
        :, adjacency.any(axis=1)
    ]


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
