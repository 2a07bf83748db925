"""Near-duplicate clustering with MinHash LSH, an odd-sketch filter and exact Jaccard verification.

A skewed bucket may hold a third of all documents, so its pairs are never enumerated.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The document with the smallest id in a bucket is its pivot. Each document is compared with its
   closest pivot by sketch distance, which connects most of each cluster at one comparison each.
3. Buckets whose pivots now share a component form a group. Its outliers (the ``stranger`` column)
   are the members outside that component. They are compared with all members, one tile of two
   bounded blocks at a time, so every pair that shares a band is already connected or compared.

Texts are shuffled only to tiles where they pass the sketch filter, and each tile returns only a
spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from odograph.llm.frames import join_doc_results, deduplicate_by_key, with_arrow_columns
from odograph.llm.odd_sketches import SKETCH_FIELDS, Similarity
from odograph.llm.words import counts_to_offsets
from odograph.primitives.graphs import connected_components
from odograph.primitives.joins import lookup, disable_broadcast
from odograph.scratch import materialize_with_cleanup, materialize

_TILE_KEYS = ["group", "row", "column"]
# Overhead of a document's bands and sketch when sizing blocks, measured in words.
_WORDS_PER_SKETCH = 200
_LINKS_PER_TASK = 1_000_000


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_words: int = 250_000
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each connected component of near-duplicates.

    Each ``text`` is compared as a set of word shingles, of size ``n_shingles``. Words are split on
    ASCII whitespace, with A to Z lowercased. ``kept`` flags one document per component. Pairs below
    the threshold are never linked; see `Similarity` for the false negative rate. A task compares
    two blocks of about ``block_words`` words at a time, which does not affect the result.

    Texts that are null or have no words are never linked. Ids are handled as in
    `deduplicate_by_key`, and existing columns with the output names are replaced.
    """
    docs = deduplicate_by_key(docs)
    texts = docs.select(col("doc_id").cast("long"), "text")
    components = materialize_with_cleanup(
        docs.sparkSession,
        "components",
        lambda: _assign_components(texts, similarity, block_words),
    )
    return join_doc_results(
        docs, components.withColumn("kept", expr("doc_id = component_id"))
    )


def _assign_components(
    texts: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    sketches = with_arrow_columns(texts, similarity.sketch, SKETCH_FIELDS, "text").drop(
        "text"
    )
    sketches = materialize(sketches, "sketches")
    canonical_ids = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id"))
    )
    canonical_ids = materialize(canonical_ids.toDF("digest", "node"), "originals")
    deduplicated = sketches.join(
        canonical_ids.selectExpr("node AS doc_id"), "doc_id", "left_semi"
    )
    pivots = materialize(_find_pivots(deduplicated), "pivots")
    candidate_ids = pivots.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    candidates = (
        sketches.drop("digest").join(candidate_ids, "doc_id").join(texts, "doc_id")
    )
    candidates = materialize(candidates, "suspects")

    pivot_tiles = _assign_tiles(
        _group_by_pivot(pivots, candidates, similarity), block_words
    )
    initial_roots = _connected_components(
        _find_verified_links(pivot_tiles, candidates, similarity)
    )
    tiles = _assign_tiles(
        _group_by_component(pivots, initial_roots, candidates), block_words
    )
    new_links = _find_verified_links(
        _filter_by_sketch(tiles, candidates, similarity), candidates, similarity
    )
    roots = _connected_components(initial_roots.union(new_links))

    digest_roots = canonical_ids.join(roots, "node", "left")
    return lookup(sketches, digest_roots, ["digest"]).select(
        "doc_id", "n_shingles", coalesce("root", "node", "doc_id").alias("component_id")
    )


def _find_pivots(sketches: DataFrame) -> DataFrame:
    """Pair each document with every distinct ``pivot`` of its buckets, excluding itself."""
    doc_buckets = sketches.select("doc_id", explode_outer("bands").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        lookup(doc_buckets, disable_broadcast(shared_buckets), ["bucket"], "inner")
        .filter("doc_id != pivot")
        .select("doc_id", "pivot")
        .distinct()
    )


def _group_by_pivot(
    pivots: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Group documents by closest pivot, flagging the pivot as its group's only outlier."""
    sketches = candidates.select("doc_id", "sketch")
    xor_counts = zip_with("sketch", "other", lambda a, b: bit_count(a.bitwiseXOR(b)))
    closest_pivots = (
        lookup(
            pivots.join(sketches, "doc_id"),
            sketches.toDF("pivot", "other"),
            ["pivot"],
            "inner",
        )
        .withColumn("odd_bits", aggregate(xor_counts, lit(0), lambda acc, x: acc + x))
        .filter(col("odd_bits") <= similarity.odd_bits(deviations=1))
        .groupBy("doc_id")
        .agg(F.min(struct("odd_bits", "pivot"))["pivot"].alias("group"))
    )
    return (
        closest_pivots.select(
            "group", explode(array("doc_id", "group")).alias("doc_id")
        )
        .distinct()
        .join(candidates.select("doc_id", "n_words"), "doc_id")
        .withColumns({"component": col("doc_id"), "stranger": expr("doc_id = group")})
    )


def _group_by_component(
    pivots: DataFrame, roots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Group all documents in each bucket by the component of the bucket's pivot."""
    members = (
        lookup(pivots, roots.toDF("pivot", "root"), ["pivot"])
        .select(coalesce("root", "pivot"), explode(array("doc_id", "pivot")))
        .toDF("group", "doc_id")
        .distinct()
    )
    return (
        members.join(candidates.select("doc_id", "n_words"), "doc_id")
        .join(roots.toDF("doc_id", "component"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
        .withColumn("stranger", expr("component != group"))
    )


def _assign_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Assign each group's members to tiles, pairing each outlier with every other member once.

    Outlier blocks are numbered from 0 upwards and all other blocks from -1 downwards. A tile
    pairs an outlier block (``row``) with any block numbered no higher (``column``).
    """
    members = materialize(members, "members")
    is_outlier = col("stranger")
    doc_size = least(col("n_words") + _WORDS_PER_SKETCH, lit(block_words))
    block_counts = (
        members.groupBy("group")
        .agg(
            ceil(F.sum(when(is_outlier, doc_size)) / block_words).alias("upwards"),
            ceil(F.sum(when(~is_outlier, doc_size)) / block_words).alias("downwards"),
        )
        .filter("upwards > 0")
    )
    id_hash = xxhash64("doc_id")
    block = col("block")
    block_id = when(is_outlier, pmod(id_hash, "upwards")).otherwise(
        -1 - pmod(id_hash, "downwards")
    )
    paired_blocks = sequence(
        when(is_outlier, -col("downwards")).otherwise(0), col("upwards") - 1
    )
    return (
        lookup(members, block_counts, ["group"], "inner")
        .select("*", block_id.alias("block"), explode(paired_blocks).alias("opposite"))
        .withColumns(
            {"row": greatest(block, "opposite"), "column": least(block, "opposite")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "component")
    )


def _filter_by_sketch(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the members of each tile that pass the sketch filter against another member."""
    columns = tiles.columns

    def filter_tile(tile: pa.Table) -> pa.Table:
        has_match = np.zeros(len(tile), bool)
        for member, matches in _iter_candidates(
            tile, tile["component"].to_numpy(), similarity
        ):
            has_match[member] = has_match[matches] = True
        return tile.select(columns).filter(has_match)

    with_sketches = disable_broadcast(tiles).join(candidates.drop("text"), "doc_id")
    return with_sketches.groupBy(*_TILE_KEYS).applyInArrow(
        filter_tile, tiles.schema.toNullable()
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a spanning forest of each tile's verified near-duplicate components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile.sort_by("doc_id"), similarity)

    with_texts = disable_broadcast(tiles).join(candidates, "doc_id")
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, root long"
    )


def _iter_candidates(
    tile: pa.Table, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member of the tile's row block with its candidate matches in the column block.

    Candidates share a band, pass the sketch filter and are in different ``components`` when yielded.
    """
    bands, sketches = (
        tile[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )
    blocks = tile["block"].to_numpy()
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    col_members = np.flatnonzero(blocks == column)
    limit = similarity.odd_bits(similarity.tolerance)
    for i, member in enumerate(np.flatnonzero(blocks == row)):
        others = col_members[:i] if row == column else col_members
        others = others[components[others] != components[member]]
        others = others[(bands[others] == bands[member]).any(axis=1)]
        others = others[
            np.bitwise_count(sketches[others] ^ sketches[member]).sum(axis=1) <= limit
        ]
        if len(others):
            yield member, others


def _spanning_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    shingle_sets = similarity.exact_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    initial = tile["component"].to_numpy()
    components = initial.copy()
    shingle_mask = np.zeros(sizes.sum(), bool)
    for member, others in _iter_candidates(tile, components, similarity):
        shingle_mask[shingle_sets[member]] = True
        is_shared = shingle_mask[
            np.concatenate([shingle_sets[other] for other in others])
        ]
        shingle_mask[shingle_sets[member]] = False
        intersection = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        union = sizes[member] + sizes[others] - intersection
        verified = others[100 * intersection >= similarity.min_percent * union]
        to_merge = components[np.append(verified, member)]
        components[np.isin(components, to_merge)] = to_merge.min()
    links = np.unique(np.stack([initial, components])[:, initial != components], axis=1)
    return pa.table({"node": links[0], "root": links[1]})


def _connected_components(links: DataFrame) -> DataFrame:
    """Return the ``root`` of each linked ``node``.

    Larger partitions contract more of the graph locally, so coalescing reduces the iterations.
    """
    links = materialize(links, "links")
    n_partitions = 1 + links.count() // _LINKS_PER_TASK
    return connected_components(links.coalesce(n_partitions))
