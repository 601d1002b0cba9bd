"""Near-duplicate clustering with b-bit MinHash sketches.

Documents with identical shingle sets are deduplicated first. The rest become candidates when they share an LSH band.
Candidate pairs are filtered by their estimated similarity, then verified against the full shingle sets.

Buckets are never expanded into all pairs up front. Members are first compared with one pivot, which links most near
duplicates, so only cross-group pairs remain to be checked. A bucket with many such pairs is caused by a shared
passage, or by edited copies just below the threshold. Its members are split into smaller buckets by prefix filtering:
two similar sets must share one of their rarest shingles. This is exact, so none of these steps loses a match.

An entry represents a document in the bucket ``band``. Its ``shared`` column is an upper bound on its shingle overlap
with any document that it must be compared with in that bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from weirline.llm.arrays import Ragged
from weirline.llm.components import connected_components
from weirline.llm.corpus import deduplicate_texts_by_id, deduplicate_by_key
from weirline.llm.minhash import MinHash
from weirline.llm.shingles import shingle_sets
from weirline.llm.tasks import Columns, map_partitions, map_texts
from weirline.operators.joins import lookup_join, salted_join
from weirline.sources.catalog import create_empty_df
from weirline.sources.scratch import materialise, materialise_result

# Maximum probability that the similarity estimate rejects a pair exactly at the threshold.
FALSE_NEGATIVE_RISK = 1e-7
# A bucket is oversized if it may contain more than this many cross-group pairs.
CROWDED_FROM = 128
# The remaining entries of a bucket are compared in tiles of about this many members per side.
TILE = 512
_ENTRY_COLUMNS = ["band", "doc_id", "size", "shared", "signature"]


def minhash_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    percent: int = 80,
    risk: float = FALSE_NEGATIVE_RISK,
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match when the Jaccard similarity of their shingle sets is at least ``percent``, inclusive.
    ``component_id`` is the smallest ``doc_id`` in the connected component of matches. There are no false positives.
    A pair at the threshold is missed with probability at most ``risk`` plus the scheme's ``miss_probability``
    (2.3e-7 by default), and more similar pairs are missed far less often.

    Lowercasing is ASCII-only and texts are never truncated. A text shorter than the shingle width forms one shingle,
    and a null text or one with no words matches nothing. Rows are deduplicated by ``doc_id``, keeping the text that
    sorts last, and rows with a null id are dropped. Empty input returns no rows. Other columns are dropped.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = deduplicate_texts_by_id(docs)
    sketches = materialise(scheme.sketch(texts))
    groups_df = materialise_result(
        docs.sparkSession,
        partial(_cluster_sets, texts, sketches, scheme, percent, risk),
    )
    component_id = coalesce("group", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "size", "digest"), groups_df, "digest", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_minhash_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), *, percent: int = 80
) -> DataFrame:
    """Drop the near duplicates found by ``minhash_groups``, preserving all columns and rows with a null ``doc_id``."""
    duplicate_ids_df = (
        minhash_groups(docs, scheme, percent=percent).where("NOT kept").select("doc_id")
    )
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text").join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated_df)


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs, given as entry structs ``a`` and ``b``. ``texts`` holds every candidate's text."""

    texts: DataFrame
    scheme: MinHash
    percent: int
    risk: float

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """Return the full shingle set of each given document as sorted hashes."""

        def shingle_block(
            block: pa.RecordBatch, width: int = self.scheme.width
        ) -> Columns:
            return {
                "doc_id": block["doc_id"],
                "shingles": shingle_sets(block["text"], width).to_bytes(),
            }

        return map_texts(
            self.texts.join(ids, "doc_id", "left_semi"),
            shingle_block,
            "doc_id bigint, shingles binary",
        )

    def may_link(self) -> Column:
        max_overlap = least("a.shared", "b.shared")
        can_reach_threshold = 100 * max_overlap >= self.percent * (
            col("a.size") + col("b.size") - max_overlap
        )
        estimate = self.scheme.similarity(col("a.signature"), col("b.signature"))
        return can_reach_threshold & (
            estimate >= self.scheme.least_estimate(self.percent / 100, self.risk)
        )

    def joined(self, groups_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Verify the candidate pairs and return the groups with the confirmed matches merged in."""
        pairs = candidates_df.where(self.may_link()).selectExpr(
            "a.doc_id AS a", "b.doc_id AS b"
        )
        pairs = enriched_df = materialise(pairs.distinct())
        if pairs.isEmpty():
            return groups_df
        sets_df = materialise(
            self.sets_of(
                pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
            )
        )
        for side in "ab":
            enriched_df = salted_join(
                enriched_df, sets_df.toDF(side, f"{side}_set"), side, sampled=pairs
            )
        verify = partial(map, partial(_verify_pairs, percent=self.percent))
        return connected_components(
            materialise(
                map_partitions(enriched_df, verify, "a bigint, b bigint")
            ).union(groups_df)
        )

    def by_rarest_shingles(self, entries_df: DataFrame) -> DataFrame:
        """Apply prefix filtering: index each document by every shingle that could be the rarest shared with a match."""

        def explode_batch(batch: pa.RecordBatch) -> Columns:
            shingles = Ragged.from_bytes(batch["shingles"], np.int64)
            return {
                "band": shingles.values,
                "doc_id": batch["doc_id"].take(shingles.rows),
            }

        def explode_shingles(rows: DataFrame) -> DataFrame:
            sets_df = self.sets_of(rows.select("doc_id"))
            return map_partitions(
                sets_df, partial(map, explode_batch), "band bigint, doc_id bigint"
            )

        def filter_by_overlap(rows: DataFrame, n_skipped: Column) -> DataFrame:
            overlap_df = rows.withColumn("shared", col("size") - n_skipped)
            return overlap_df.where(100 * col("shared") >= self.percent * col("size"))

        members_df = materialise(
            entries_df.select("doc_id", "size", "signature").distinct()
        )
        by_shingle = explode_shingles(members_df).groupBy("band")
        doc_freq_df = materialise(
            by_shingle.agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        )
        # Documents that only share a passage have too many unique shingles to match, so prune them before ranking.
        unique_counts_df = doc_freq_df.where("holders = 1").groupBy("doc_id").count()
        eligible_df = materialise(
            filter_by_overlap(
                members_df.join(unique_counts_df, "doc_id", "left"), zeroifnull("count")
            )
        )
        postings_df = lookup_join(
            explode_shingles(eligible_df),
            doc_freq_df.where("holders > 1").drop("doc_id"),
            "band",
        ).join(eligible_df, "doc_id")
        rank = (
            zeroifnull("count")
            + row_number().over(Window.partitionBy("doc_id").orderBy("holders", "band"))
            - 1
        )
        return materialise(filter_by_overlap(postings_df, rank).select(*_ENTRY_COLUMNS))


def _verify_pairs(pairs: pa.RecordBatch, percent: int) -> Columns:
    """Return the pairs whose exact Jaccard similarity meets the threshold. The shingle sets must be sorted."""
    left, right = (
        Ragged.from_bytes(pairs[name], np.uint64) for name in ("a_set", "b_set")
    )
    overlap = np.array(
        [
            np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
            for a, b in zip(left, right)
        ]
    )
    is_match = 100 * overlap >= percent * (left.lengths + right.lengths - overlap)
    return {side: pairs[side].filter(is_match) for side in "ab"}


def _cluster_sets(
    texts: DataFrame, sketches: DataFrame, scheme: MinHash, percent: int, risk: float
) -> DataFrame:
    """Cluster the distinct shingle sets and return the ``group`` of each ``digest``."""
    distinct_df = materialise(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    entries_df = _build_band_index(sketches, distinct_df.select("doc_id"))
    candidates_df = texts.join(
        materialise(entries_df.select("doc_id").distinct()), "doc_id"
    )
    verifier = _PairVerifier(materialise(candidates_df), scheme, percent, risk)

    pivot_pairs_df = _pair_with_pivots(entries_df, merit=bitwise_not("doc_id"))
    groups_df = verifier.joined(
        create_empty_df(texts.sparkSession, "node bigint, component bigint"),
        pivot_pairs_df,
    )
    pending_df = _find_multi_group_entries(pivot_pairs_df.select("a.*"), groups_df)
    is_oversized = col("strays") > CROWDED_FROM / col("members")
    if not (oversized_df := pending_df.where(is_oversized)).isEmpty():
        # Pivot on the member with the fewest rarer shingles, as it is closest to the centre of a near-duplicate group.
        pivot_pairs_df = _pair_with_pivots(
            verifier.by_rarest_shingles(oversized_df), merit=col("shared") / col("size")
        )
        groups_df = verifier.joined(
            groups_df, _filter_cross_group_pairs(pivot_pairs_df, groups_df)
        )
        pending_df = _find_multi_group_entries(
            pivot_pairs_df.select("a.*").union(
                pending_df.where(~is_oversized).select(*_ENTRY_COLUMNS)
            ),
            groups_df,
        )
    groups_df = verifier.joined(groups_df, _generate_candidate_pairs(pending_df))
    return _with_group(distinct_df, groups_df).select("digest", "group")


def _build_band_index(sketches: DataFrame, ids: DataFrame) -> DataFrame:
    """Build the LSH index for the given documents, dropping singleton buckets before joining the signatures."""
    bands_df = sketches.join(ids, "doc_id").select(
        "doc_id", explode("bands").alias("band")
    )
    shared_bands_df = bands_df.groupBy("band").count().where("count > 1").select("band")
    matched_df = lookup_join(bands_df, shared_bands_df, "band", "left_semi")
    return materialise(
        matched_df.join(sketches.withColumn("shared", col("size")), "doc_id").select(
            *_ENTRY_COLUMNS
        )
    )


def _pair_with_pivots(entries_df: DataFrame, merit: Column) -> DataFrame:
    """Pair each entry (``a``) with its bucket's pivot (``b``), the entry of highest ``merit``. Omit self-pairs."""
    pivots_df = entries_df.groupBy("band").agg(
        max_by(struct(*_ENTRY_COLUMNS), struct(merit, "doc_id")).alias("b")
    )
    return (
        lookup_join(entries_df, pivots_df, "band")
        .where("doc_id != b.doc_id")
        .select(struct(*_ENTRY_COLUMNS).alias("a"), "b")
    )


def _with_group(
    rows: DataFrame, groups_df: DataFrame, doc_id: str = "doc_id", name: str = "group"
) -> DataFrame:
    joined_df = lookup_join(
        rows.withColumn("node", col(doc_id)), groups_df, "node", "left"
    )
    return joined_df.select(*rows.columns, coalesce("component", "node").alias(name))


def _filter_cross_group_pairs(pairs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the pairs whose documents are in different groups."""
    for side in "ab":
        pairs = _with_group(pairs, groups_df, f"{side}.doc_id", f"{side}_group")
    return pairs.where("a_group != b_group")


def _find_multi_group_entries(entries_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the entries of buckets that span several groups, with bucket statistics.

    ``members`` is the bucket size, ``main`` its largest group, and ``strays`` the number of entries outside that group.
    """
    labelled_df = materialise(_with_group(entries_df, groups_df))
    bucket_stats_df = (
        labelled_df.groupBy("band", "group")
        .count()
        .groupBy("band")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("strays"),
            max_by("group", "count").alias("main"),
        )
    )
    return materialise(
        lookup_join(
            labelled_df, materialise(bucket_stats_df.where("strays > 0")), "band"
        )
    )


def _generate_candidate_pairs(pending_df: DataFrame) -> DataFrame:
    """Pair each entry outside its bucket's largest group with that bucket's entries from other groups.

    Filters on the result are pushed down into the join.
    """

    def assign_tiles(
        rows: DataFrame, name: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        """Hash each row to one tile on its own side of the join and replicate it across the other side's tiles."""
        return rows.select(
            "band",
            pmod(xxhash64("doc_id"), ceil(col(size_col) / TILE)).alias(size_col),
            explode(sequence(lit(0), ceil(col(other_size_col) / TILE) - 1)).alias(
                other_size_col
            ),
            struct(*_ENTRY_COLUMNS, "group", "main").alias(name),
        )

    minority_df = assign_tiles(
        pending_df.where("group != main"),
        "a",
        size_col="strays",
        other_size_col="members",
    )
    members_df = assign_tiles(
        pending_df, "b", size_col="members", other_size_col="strays"
    )
    return minority_df.join(members_df, ["band", "strays", "members"]).where(
        "b.group = b.main OR a.group < b.group"
    )
