"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, `A @ A.T` holds the intersection size of every
pair. Nearly all pairs fall below the threshold, so only tiles that can contain a link are computed:

1. Deduplicate documents with identical shingle sets into one row.
2. Apply prefix filtering. Shingles are ordered globally, frequent ones last. Two rows can link only
   if their first shared shingles occur early enough for the rest of both rows to meet the
   threshold. This prunes most rows and bounds the set sizes that the remaining rows can match.
3. Group rows by *anchor* and compare them with it. Rows that link to the anchor are already
   connected and need no pairwise comparison, so a large near-duplicate cluster takes linear work.
4. Compare all other rows within the bounds in tiles of bounded size. Each tile computes exact
   intersections of full rows and emits a spanning forest of its links instead of all pairs.

This is sufficient for connected components. `similar_pairs` and `count_links` compare all candidate
pairs and report every link in a tile. Nothing is capped or sampled. Shingles are identified by
64-bit keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opsflow.llm.arrays import to_list_array, lengths_to_offsets
from opsflow.llm.corpus import (
    count_keys,
    filter_by_ids,
    deduplicate_by_doc_id,
    split_batches,
    select_texts,
)
from opsflow.llm.shingles import build_shingle_sets
from opsflow.llm.tiles import LINK_COUNTS_SCHEMA, LINKS_SCHEMA, Tile
from opsflow.operators.graphs import connected_components
from opsflow.storage import materialize

# Number of hash buckets used to count shingles, independent of corpus size.
_SKETCH_CELLS = 1 << 17
# A row's *slack* is the number of its shingles that a matching row may lack. Each multiple of this
# much slack adds one shingle to the prefix and one required prefix match.
_SLACK_PER_REQUIRED_MATCH = 3
# Minimum row weight, in shingles, when sizing blocks. This bounds the number of cells per tile.
_MIN_ROW_WEIGHT = 256
# Large comparisons are split into one tile per task, subject to this minimum block size.
_MIN_BLOCK_ROWS = 64
# Anchors are cheap to replicate, so blocks compared only with an anchor shrink by this factor.
_ANCHOR_BLOCK_DIVISOR = 32
_MATRIX_ROW_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, prefix array<long>, n_rare long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`shingle_words`) and Jaccard threshold for a link (`percent`).

    `block_shingles` is the approximate number of entries per block. It does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )


@dataclass(frozen=True)
class JaccardJoin:
    """Join result: `sizes` (`n_shingles` per document) and `links` (`source`, `target`, `jaccard`).

    Every link is exact. Pairs that are already connected transitively may be omitted, so a cluster
    has about as many links as members.
    """

    sizes: DataFrame
    links: DataFrame

    def components(self) -> DataFrame:
        """Return `sizes` with `component_id`, the minimum id in each connected component."""
        labelled = self.sizes.join(_component_min_ids(self.links), "doc_id", "left")
        return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


@dataclass(frozen=True)
class SimilarPairs:
    """Full join result, with identical shingle sets collapsed to one representative document.

    `members` holds each document's `n_shingles` and `representative` (the minimum id with its set).
    `pairs` holds each link between representatives once: `source`, a greater `target`, `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoin:
    """Link documents whose shingle sets meet the Jaccard similarity threshold.

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than the shingle
    size forms one shingle. A text that is null or has no words has no shingles and no links. Rows
    with a null id are dropped, and duplicate ids produce one result.
    """
    matrix = _IncidenceMatrix(docs, config)

    def find_spanning_links(comparisons: DataFrame, block_shingles: int) -> DataFrame:
        block_config = replace(config, block_shingles=block_shingles)
        return _multiply_tiles(
            comparisons,
            matrix.candidates,
            block_config,
            Tile.spanning_links,
            LINKS_SCHEMA,
        )

    anchor_block_shingles = max(1, config.block_shingles // _ANCHOR_BLOCK_DIVISOR)
    anchor_links = find_spanning_links(
        _build_anchor_comparisons(matrix.anchored), anchor_block_shingles
    )
    comparisons = _build_group_comparisons(
        matrix.entries, _flag_anchor_links(matrix.anchored, anchor_links)
    )
    group_links = find_spanning_links(comparisons, config.block_shingles)
    links = anchor_links.union(group_links).union(
        matrix.copies.withColumn("jaccard", lit(1.0))
    )
    return JaccardJoin(matrix.sizes, links)


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all links between distinct shingle sets, handling input as in `jaccard_join`.

    A text with no words is its own representative. The number of pairs is quadratic in the size of
    a near-duplicate cluster, so use `count_links` first to check the output size.
    """
    matrix = _IncidenceMatrix(docs, config)
    pairs = _multiply_tiles(
        matrix.all_meetings(), matrix.candidates, config, Tile.all_links, LINKS_SCHEMA
    )
    return SimilarPairs(matrix.members(), pairs)


def count_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles` and `n_links`, the number of other documents it links to.

    Exact duplicates count, and a text with no words has no links; see `jaccard_join`. Tiles emit
    only row sums, so no pairs are stored, although every near-duplicate pair is still compared.
    """
    matrix = _IncidenceMatrix(docs, config)
    duplicate_counts = matrix.copies.groupBy(col("first").alias("doc_id")).agg(
        count("*").alias("n")
    )
    duplicate_counts = materialize(duplicate_counts, "copy-counts")
    n_members = (coalesce("n", lit(0)) + 1).alias("n_members")
    weighted = matrix.candidates.join(duplicate_counts, "doc_id", "left").select(
        "doc_id", "text", n_members
    )
    tile_counts = _multiply_tiles(
        matrix.all_meetings(), weighted, config, Tile.link_counts, LINK_COUNTS_SCHEMA
    )
    totals = tile_counts.union(duplicate_counts).groupBy(
        col("doc_id").alias("representative")
    )
    totals = materialize(totals.agg(F.sum("n_links").alias("n_links")), "link-counts")
    doc_counts = (
        matrix.members().join(totals, "representative", "left").fillna(0, "n_links")
    )
    return doc_counts.select("doc_id", "n_shingles", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns."""
    duplicates = (
        jaccard_join(docs, config).components().filter("doc_id <> component_id")
    )
    return filter_by_ids(
        deduplicate_by_doc_id(docs),
        materialize(duplicates.select("doc_id"), "surplus"),
        "anti",
    )


class _IncidenceMatrix:
    """Materialized incidence matrix, pruned to the `entries` and `candidates` that could link."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        texts = select_texts(docs)
        rows = materialize(_build_matrix_rows(texts, config), "shingle-rows")
        self.sizes = rows.select("doc_id", "n_shingles")
        self.copies = materialize(_find_exact_duplicates(rows), "copies")
        distinct_rows = filter_by_ids(rows, self.copies, "anti")
        self.entries = materialize(
            _filter_prefix_entries(distinct_rows, config), "entries"
        )
        self.anchored = materialize(_assign_anchors(self.entries), "anchors")
        candidates = filter_by_ids(texts, self.anchored, "semi")
        self.candidates = materialize(candidates, "candidates", compression="zstd")

    def members(self) -> DataFrame:
        """Return `sizes` with each document's `representative`."""
        joined = self.sizes.join(self.copies, "doc_id", "left")
        return joined.withColumn("representative", coalesce("first", "doc_id")).drop(
            "first"
        )

    def all_meetings(self) -> DataFrame:
        """Return comparisons without anchor pruning. Each linked pair is compared exactly once."""
        return _build_group_comparisons(
            self.entries, self.anchored.withColumn("tied", lit(False))
        )


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return rows that duplicate a smaller id's shingle set, with the minimum id as `first`."""
    by_digest = rows.filter("n_shingles > 0").groupBy("digest")
    first_ids = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    duplicates = rows.join(materialize(first_ids, "first-copies"), "digest").filter(
        "doc_id <> first"
    )
    return duplicates.select("doc_id", "first")


def _build_frequency_sketch(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return each sketch cell's frequency level: the bit length of its count above the noise floor."""

    def count_cells(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cells = build_shingle_sets(batch, shingle_words).shingles & (_SKETCH_CELLS - 1)
        return cells, np.ones_like(cells)

    cells = count_keys(texts, count_cells).toArrow()
    counts = np.zeros(_SKETCH_CELLS)
    counts[cells["key"].to_numpy()] = cells["n"].to_numpy()
    median = np.median(counts)
    excess = np.maximum(counts - median - 5 * np.sqrt(median + 1), 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8)


def _build_matrix_rows(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, digest and the `prefix` that any match must overlap.

    The first `n_rare` shingles of the prefix are rare according to the frequency sketch.
    """
    shingle_words = config.shingle_words
    frequency_sketch = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts, shingle_words)
    )

    def build_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            slack = sets.sizes * (100 - config.percent) // 100
            prefix_lengths = np.minimum(
                slack + slack // _SLACK_PER_REQUIRED_MATCH + 2, sets.sizes
            )
            digests, prefixes, n_rare = [], [], []
            for row, length in zip(sets.rows(), prefix_lengths.tolist()):
                levels = frequency_sketch.value[row & (_SKETCH_CELLS - 1)]
                prefix_indices = levels.argsort(kind="stable")[:length]
                digests.append(xxhash.xxh3_128_digest(row))
                prefixes.append(row[prefix_indices])
                n_rare.append(length - np.count_nonzero(levels[prefix_indices]))
            prefix = to_list_array(
                lengths_to_offsets(prefix_lengths), np.concatenate(prefixes)
            )
            names = ["doc_id", "n_shingles", "digest", "prefix", "n_rare"]
            yield pa.record_batch(
                [batch["doc_id"], sets.sizes, digests, prefix, n_rare], names
            )

    return texts.mapInArrow(build_rows, _MATRIX_ROW_SCHEMA)


def _filter_prefix_entries(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep entries that could be a row's first shared shingle with a match of size up to `reach`.

    The first `proofs` shared shingles of two linked rows fall in both prefixes, so each occurs in
    multiple rows. The overlap is at most those shingles plus the ones after the last of them.
    """
    size = col("n_shingles")
    position = col("place")
    entry = posexplode("prefix").alias("place", "shingle")
    entries = rows.select("doc_id", size, "n_rare", entry)
    # Shuffle and count only the rare shingles. Frequent ones pass through unfiltered.
    rare = entries.filter("place < n_rare").drop("n_rare")
    rare = rare.withColumn("n", count("*").over(Window.partitionBy("shingle")))
    shared = (
        rare.filter("n > 1")
        .drop("n")
        .union(entries.filter("place >= n_rare").drop("n_rare"))
    )

    def compute_slack(n_shingles: Column) -> Column:
        return floor(n_shingles * (100 - config.percent) / 100)

    min_match_size = size - compute_slack(size)
    shared_prefix = col("kept")
    n_required = col("proofs")
    min_shared = least(
        floor(compute_slack(min_match_size) / _SLACK_PER_REQUIRED_MATCH) + 2,
        min_match_size,
    )
    sorted_entries = sort_array(collect_list(struct(position, "shingle"))).alias("kept")
    prefixes = (
        shared.groupBy("doc_id", size)
        .agg(sorted_entries)
        .withColumn("proofs", min_shared.cast("int"))
    )
    n_runs = greatest(F.size(shared_prefix) - n_required + 1, lit(0))
    start_shingles = F.slice(shared_prefix.shingle, 1, n_runs)
    end_positions = F.slice(shared_prefix.place, n_required, n_runs)
    runs = prefixes.select(
        "*", inline(arrays_zip(start_shingles, end_positions)).alias("shingle", "place")
    )
    max_overlap = n_required + size - 1 - position
    max_match_size = floor(max_overlap * (100 + config.percent) / config.percent) - size
    return runs.select("shingle", "doc_id", size, max_match_size.alias("reach"))


def _assign_anchors(entries: DataFrame) -> DataFrame:
    """Assign each row an `anchor`: the row with the largest `reach` for its most frequent shingle."""
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("n"), F.max(struct("reach", "doc_id")).alias("hub")
    )
    shingle_stats = materialize(shingle_stats.filter("n > 1"), "columns")
    anchor = (
        F.max(struct("n", "hub")).getField("hub").getField("doc_id").alias("anchor")
    )
    return (
        entries.join(shingle_stats, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(anchor)
    )


def _build_anchor_comparisons(anchored: DataFrame) -> DataFrame:
    """Build comparisons with each anchor on the left and its assigned rows on the right."""
    members = anchored.filter("doc_id <> anchor")
    anchors = members.select("anchor").distinct()
    left = anchors.selectExpr(
        "anchor AS meeting",
        "true AS left",
        "false AS right",
        "anchor AS doc_id",
        "0 AS n_shingles",
    )
    return left.union(
        members.selectExpr("anchor", "false", "true", "doc_id", "n_shingles")
    )


def _flag_anchor_links(anchored: DataFrame, anchor_links: DataFrame) -> DataFrame:
    """Set `tied` for rows that are their own anchor or link to their anchor."""
    linked = anchor_links.selectExpr("target AS doc_id", "true AS linked")
    is_connected = (col("doc_id") == col("anchor")) | col("linked").isNotNull()
    return anchored.join(linked, "doc_id", "left").withColumn("tied", is_connected)


def _build_group_comparisons(entries: DataFrame, anchored: DataFrame) -> DataFrame:
    """For each pair of groups, select rows sharing a shingle with the other within the size bounds.

    Each anchor's rows form two groups: those connected to it (`tied`) and the rest. Only the latter
    is also compared with itself.
    """
    groups = anchored.select("doc_id", struct("anchor", "tied").alias("own"))
    entries = materialize(entries.join(groups, "doc_id"), "grouped-entries")
    group_bounds = entries.groupBy("shingle", col("own").alias("other")).agg(
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("n"),
    )
    group = col("own")
    other_group = col("other")
    size = col("n_shingles")
    in_bounds = (col("least_size") <= col("reach")) & (size <= col("most_reach"))
    needs_comparison = (group != other_group) | (~group.tied & (col("n") > 1))
    candidates = entries.join(materialize(group_bounds, "offers"), "shingle").filter(
        in_bounds & needs_comparison
    )
    comparison_key = array(
        least(group, other_group), greatest(group, other_group)
    ).alias("meeting")
    sides = (group <= other_group).alias("left"), (group >= other_group).alias("right")
    return candidates.select(comparison_key, *sides, "doc_id", size).distinct()


def _multiply_tiles(
    comparisons: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_func: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Multiply each comparison's `left` and `right` rows, applying `tile_func` to every tile."""

    def multiply_tile(rows: pa.Table) -> pa.Table:
        left = rows.filter(rows["on_left"])
        right = rows.filter(rows["on_right"])
        return tile_func(Tile(left, right, config.shingle_words, config.percent))

    n_partitions = int(
        comparisons.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assignments = _assign_tiles(
        materialize(comparisons, "meetings"), config.block_shingles, n_partitions
    )
    tiles = assignments.join(texts, "doc_id").select(
        "meeting", *texts.columns, inline("tiles")
    )
    by_tile = tiles.repartitionById(n_partitions, "task").groupBy(
        "task", "meeting", "tile"
    )
    return materialize(by_tile.applyInArrow(multiply_tile, schema), "links")


def _assign_tiles(
    comparisons: DataFrame, block_shingles: int, n_partitions: int
) -> DataFrame:
    """Split both sides of each comparison into blocks and list the `tiles` each row belongs to.

    Each comparison's tiles are assigned to partitions round-robin to avoid skew.
    """

    def count_blocks(side: str) -> Column:
        weight = when(col(side), greatest("n_shingles", lit(_MIN_ROW_WEIGHT)))
        blocks_for_size = least(ceil(F.sum(weight) / block_shingles), count_if(side))
        blocks_for_parallelism = least(
            ceil(count_if(side) / _MIN_BLOCK_ROWS), lit(math.isqrt(n_partitions))
        )
        return greatest(blocks_for_size, blocks_for_parallelism).alias(f"{side}_blocks")

    block_counts = comparisons.groupBy("meeting").agg(
        count_blocks("left"), count_blocks("right")
    )
    block_counts = materialize(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0"), "tilings"
    )
    left, right = col("left"), col("right")
    n_blocks = when(left, col("left_blocks")).otherwise(col("right_blocks"))
    n_other_blocks = when(left, col("right_blocks")).otherwise(col("left_blocks"))
    block = pmod(xxhash64("doc_id"), n_blocks)

    def build_tile(other_block: Column) -> Column:
        # A self-comparison needs only the tiles on and above the diagonal.
        on_left = left & (~right | (block <= other_block))
        on_right = right & (~left | (block >= other_block))
        width = col("right_blocks")
        tile_id = when(on_left, block * width + other_block).otherwise(
            other_block * width + block
        )
        return struct(
            tile_id.alias("tile"),
            pmod(F.hash("meeting") + tile_id, lit(n_partitions))
            .cast("int")
            .alias("task"),
            on_left.alias("on_left"),
            on_right.alias("on_right"),
        )

    tiles = transform(sequence(lit(0), n_other_blocks - 1), build_tile)
    return comparisons.join(block_counts, "meeting").select(
        "meeting", "doc_id", tiles.alias("tiles")
    )


def _component_min_ids(links: DataFrame) -> DataFrame:
    """Map each linked `doc_id` to the minimum id in its connected component."""
    labels = materialize(connected_components(links), "components")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = labels.join(materialize(min_ids, "least-ids"), "component")
    return labelled.selectExpr("node AS doc_id", "component_id")
