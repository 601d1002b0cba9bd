"""Exact Jaccard similarity join and near-duplicate grouping of documents on word shingles.

Identical shingle sets are deduplicated first. The rest are bucketed by prefix signature, and every match is
verified against the full sets. Grouping avoids expanding a bucket of near-duplicates into all pairs: members
are compared with a single pivot, which merges most of them into one group. After that, only cross-group pairs
can change the result, and those are verified in rounds. A bitmap filter runs before pairs are joined to their
sets, which prunes most pairs of texts that only share a template. Use ``similarity_join`` to get the matching
pairs (links) between distinct sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from weirline.llm.arrays import Ragged
from weirline.llm.bitmaps import may_be_similar
from weirline.llm.components import connected_components
from weirline.llm.corpus import deduplicate_texts_by_id, deduplicate_by_key
from weirline.llm.shingles import summarise_sets, shared_shingles
from weirline.llm.signatures import CLASS_LIMITS, prefix_signatures
from weirline.llm.tasks import Columns, block_boundaries, map_partitions
from weirline.session import overriding
from weirline.sources.catalog import create_empty_df
from weirline.sources.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_result,
)

# Stop pivoting and enumerate the remaining pairs once there are at most this many per bucket entry.
PAIRS_PER_ENTRY = 16
# Approximate number of members per tile side when enumerating a bucket's candidate pairs.
TILE = 256
# Factor by which the fraction of pairs verified grows each round.
WAVE_GROWTH = 8


@dataclass(frozen=True)
class SimilarityJoin:
    """The result of a similarity join. Documents with identical sets are not expanded into pairs.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest ``doc_id`` with
    the same set. ``links`` holds each matching pair of representatives ``a < b`` with their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents that each one matches."""
        copy_counts = materialise(
            self.members.groupBy("representative").agg(F.count("*").alias("copies"))
        )
        edges = (
            self.links.select("a", "b")
            .union(self.links.select("b", "a"))
            .toDF("owner", "representative")
        )
        neighbour_counts = edges.join(copy_counts, "representative").select(
            "owner", "copies"
        )
        counts = copy_counts.selectExpr("representative", "copies - 1 AS others").union(
            neighbour_counts
        )
        totals = materialise(
            counts.groupBy("representative").agg(F.sum("others").alias("n_links"))
        )
        return self.members.join(totals, "representative").select(
            *self.members.columns, "n_links"
        )


def similarity_join(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> SimilarityJoin:
    """Find all matching pairs of distinct sets, using the input and matching rules of ``similarity_groups``.

    A document without shingles is its own representative. Buckets are tiled to spread large ones across tasks, but
    ``n`` distinct near-duplicates of a text still produce ``n * (n - 1) / 2`` pairs. Grouping them is far cheaper.
    """
    texts, summaries = _prepare_texts_and_summaries(docs, width, percent)
    distinct_sets = _distinct_sets(summaries)

    def compute_links() -> DataFrame:
        sets = _build_shared_sets(texts, summaries, distinct_sets, width, percent)
        entries = _build_signature_index(sets, percent, class_limits).withColumn(
            "group", col("doc_id")
        )
        pairs = _generate_candidate_pairs(
            entries.join(materialise(_find_multi_group_buckets(entries)), "signature"),
            sets,
            percent,
        )
        ordered_pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        return _verify_pairs(materialise(ordered_pairs.distinct()), sets, percent)

    members = summaries.join(
        distinct_sets.selectExpr("digest", "doc_id AS first"), "digest", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS representative"
    )
    return SimilarityJoin(members, materialise_result(docs.sparkSession, compute_links))


def similarity_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` (inclusive). Only ASCII letters are lowercased. A text with fewer than ``width`` words is one
    shingle; a null or wordless text has none and never matches. Duplicate ``doc_id`` values are resolved by
    keeping the greatest text, and rows with a null id are dropped. ``class_limits`` affects only performance.
    Texts are never truncated, empty input gives empty output, and other columns are dropped.
    """
    texts, summaries = _prepare_texts_and_summaries(docs, width, percent)
    # Every intermediate step is materialised, so its shuffle files can be cleaned up as soon as it finishes.
    with overriding(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        compute_groups = partial(
            _cluster_sets, texts, summaries, width, percent, class_limits
        )
        groups = materialise_result(docs.sparkSession, compute_groups)
    return summaries.join(groups, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("group", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each similarity group, preserving all columns.

    For a duplicate ``doc_id``, one row with the greatest text is kept. Rows with a null id pass through unchanged.
    """
    duplicate_ids = (
        similarity_groups(docs, width=width, percent=percent)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = deduplicate_by_key(docs, "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def _prepare_texts_and_summaries(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = deduplicate_texts_by_id(docs)
    return texts, materialise(summarise_sets(texts, width))


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its smallest ``doc_id``."""
    return materialise(
        summaries.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _build_shared_sets(
    texts: DataFrame,
    summaries: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    return materialise(
        shared_shingles(
            texts,
            distinct_sets,
            width,
            summaries.agg(F.sum("size")).first()[0] or 0,
            percent,
        )
    )


def _cluster_sets(
    texts: DataFrame,
    summaries: DataFrame,
    width: int,
    percent: int,
    class_limits: Sequence[int],
) -> DataFrame:
    """Return the ``group`` of each distinct set, keyed by ``digest``."""
    distinct_sets = _distinct_sets(summaries)
    sets = _build_shared_sets(texts, summaries, distinct_sets, width, percent)
    groups = _find_components(
        _build_signature_index(sets, percent, class_limits), sets, percent
    )
    return _with_group(distinct_sets, groups).select("digest", "group")


def _build_signature_index(
    sets: DataFrame, percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Build an inverted index with one entry per set and signature. ``widest`` is the largest set size it can match."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in block_boundaries(batch["size"].to_numpy()):
                block = batch[start:end]
                sizes = block["size"].to_numpy()
                rows = zip(
                    Ragged.from_lists(block["shingles"]),
                    Ragged.from_lists(block["holders"]),
                    sizes.tolist(),
                )
                row_signatures = [
                    prefix_signatures(
                        tokens.view(np.uint64), doc_freqs, size, percent, class_limits
                    )
                    for tokens, doc_freqs, size in rows
                ]
                signatures, overlap_bounds = zip(*row_signatures)
                row_indices = np.repeat(
                    np.arange(len(block)), list(map(len, signatures))
                )
                yield {
                    "signature": np.concatenate(signatures).view(np.int64),
                    "doc_id": block["doc_id"].take(row_indices),
                    "size": sizes[row_indices],
                    "widest": (100 + percent)
                    * np.concatenate(overlap_bounds)
                    // percent
                    - sizes[row_indices],
                }

    return materialise(
        map_partitions(
            sets,
            generate_entries,
            "signature bigint, doc_id bigint, size bigint, widest bigint",
        )
    )


def _find_components(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compute the exact connected components of the similarity graph while verifying as few pairs as possible.

    Both sides of each join on signature are materialised so that adaptive query execution can split skewed buckets.
    """
    groups = create_empty_df(index.sparkSession, "node bigint, component bigint")
    entries = index.withColumn("group", col("doc_id"))
    prev_pair_count = float("inf")
    for iteration in count():
        # The first pivot is the most central member, the one with the fewest rarer tokens. Later ones are pseudo-random.
        merit = (
            xxhash64("doc_id", lit(iteration))
            if iteration
            else col("widest") - col("size")
        )
        pairs, remaining_entries = _pair_with_pivots(entries, merit)
        groups = _merge_groups(
            groups, _verified(_filter_by_bitmap(pairs, sets, percent), sets, percent)
        )

        entries = materialise(_with_group(remaining_entries, groups))
        multi_group_buckets = materialise(_find_multi_group_buckets(entries))
        pair_count, member_count = multi_group_buckets.selectExpr(
            "sum(double(strays) * members)", "sum(members)"
        ).first()
        if not member_count:
            return groups
        entries = entries.join(multi_group_buckets, "signature")
        if (
            pair_count <= PAIRS_PER_ENTRY * member_count
            or pair_count > 0.75 * prev_pair_count
        ):
            return _merge_groups_in_rounds(
                groups, _generate_candidate_pairs(entries, sets, percent), sets, percent
            )
        entries = materialise(entries.select(*index.columns, "group"))
        prev_pair_count = pair_count


def _pair_with_pivots(entries: DataFrame, merit: Column) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs with each bucket's pivot, and the non-pivot entries that may still match each other."""
    buckets = entries.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("widest").alias("most_widest"),
        F.max(struct(merit, "doc_id", "size", "widest", "group")).alias("pivot"),
    )
    candidates = entries.join(materialise(buckets.where("members > 1")), "signature")
    candidates = materialise(
        candidates.where(
            "doc_id != pivot.doc_id AND widest >= least_size AND size <= most_widest"
        )
    )
    pairs = candidates.where(
        "group != pivot.group AND size <= pivot.widest AND pivot.size <= widest"
    )
    remaining_entries = candidates.where("members > 2").select(
        "signature", "doc_id", "size", "widest"
    )
    return pairs.selectExpr("doc_id AS a", "pivot.doc_id AS b"), remaining_entries


def _find_multi_group_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that span multiple groups.

    ``members`` is the bucket size, ``main`` its largest group and ``strays`` the number of entries in other groups.
    """
    group_counts = entries.groupBy("signature", "group").count()
    buckets = group_counts.groupBy("signature").agg(
        F.sum("count").alias("members"),
        max_by("group", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    return buckets.where("strays > 0")


def _generate_candidate_pairs(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate the cross-group pairs within each bucket that pass the size and bitmap filters."""
    entries = materialise(
        entries.join(sets.select("doc_id", "shared", "bitmap"), "doc_id")
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        """Salt the join key: hash each row to one tile on its side and replicate it across the other side's tiles."""
        return rows.select(
            "signature",
            pmod(xxhash64("doc_id"), ceil(col(side) / TILE)).alias(f"{side}_tile"),
            explode(sequence(lit(0), ceil(col(other_side) / TILE) - 1)).alias(
                f"{other_side}_tile"
            ),
            struct(
                "doc_id", "size", "widest", "group", "main", "shared", "bitmap"
            ).alias(side),
        )

    minority_members = assign_tiles(entries.where("group != main"), "strays", "members")
    all_members = assign_tiles(entries, "members", "strays")
    return (
        minority_members.join(all_members, ["signature", "strays_tile", "members_tile"])
        .where("members.group = members.main OR strays.group < members.group")
        .where("strays.size <= members.widest AND members.size <= strays.widest")
        .where(may_be_similar("strays", "members", percent))
        .selectExpr("strays.doc_id AS a", "members.doc_id AS b")
    )


def _filter_by_bitmap(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs that pass the bitmap filter."""
    joined = pairs.distinct()
    bitmaps = sets.select("doc_id", struct("size", "shared", "bitmap"))
    for side in "ab":
        joined = joined.join(bitmaps.toDF(side, f"of_{side}"), side)
    return materialise(
        joined.where(may_be_similar("of_a", "of_b", percent)).select("a", "b")
    )


def _merge_groups_in_rounds(
    groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify pairs and merge their groups in rounds, skipping pairs that earlier rounds already connected.

    The first round samples a few pairs per distinct ``a``, and the last verifies all remaining pairs.
    """
    pairs, metrics = materialise_with_metrics(
        pairs.distinct(), pairs=F.count("*"), strays=approx_count_distinct("a")
    )
    if not metrics["pairs"]:
        return groups
    sample_modulus = metrics["pairs"] // max(metrics["strays"], 1)
    while (sample_modulus := sample_modulus // WAVE_GROWTH) > 1:
        is_sampled = xxhash64("a", "b", lit(sample_modulus)) % sample_modulus == 0
        groups = _merge_groups(
            groups, _verified(pairs.where(is_sampled), sets, percent)
        )
        pairs = materialise(_filter_cross_group_pairs(pairs.where(~is_sampled), groups))
    return _merge_groups(groups, _verified(pairs, sets, percent))


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the pairs whose documents belong to different groups."""
    for side in "ab":
        pairs = pairs.join(groups.toDF(side, f"{side}_group"), side, "left")
    return pairs.where("coalesce(a_group, a) != coalesce(b_group, b)").select("a", "b")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. Shingles unique to a document count only towards its size."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(
                f"doc_id AS {side}", f"size AS {side}_size", f"shingles AS {side}_set"
            ),
            side,
        )
    overlap = F.size(array_intersect("a_set", "b_set")).cast("bigint")
    union_size = col("a_size") + col("b_size") - overlap
    return pairs.where(100 * overlap >= percent * union_size).select(
        "a", "b", (overlap / union_size).alias("similarity")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return materialise(_verify_pairs(pairs, sets, percent).select("a", "b"))


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    return groups if links.isEmpty() else connected_components(links.union(groups))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups, col("doc_id") == col("node"), "left")
    return joined.select(*rows.columns, coalesce("component", "doc_id").alias("group"))
