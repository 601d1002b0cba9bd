"""Prefix filtering with token combinations: any two similar sets are guaranteed to share a signature.

Tokens are sorted by ascending document frequency and grouped into frequency classes. A token in the
first class is a signature on its own. In class ``k``, signatures are combinations of ``k`` tokens, since a
single frequent token is not selective. To limit the number of combinations, each class is hash-partitioned and
tokens combine only within a partition. This is the partitioned k-wise scheme of Wang, Xiao, Qin, Wang, Zhang
and Ishikawa, "Local Similarity Search for Unstructured Text" (SIGMOD 2016).

If two sets share no signature within one set's prefix, and that prefix has ``n`` tokens in a partition
of class ``k``, then the other set lacks at least ``n - k + 1`` of them. The prefix is extended until these
guaranteed mismatches exceed what the similarity threshold allows.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from weirline.llm.arrays import mix64, ranges, run_offsets

# Maximum document frequency for single-token signatures and for pairs. More frequent tokens form triples.
CLASS_LIMITS = (32, 4096)


def prefix_signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    size: int,
    percent: int,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and overlap bounds for a set of ``size`` tokens, of which only ``tokens`` can be shared.

    A signature's bound is the maximum overlap with another set for which it is the first signature in common.

    Larger sets use more partitions. Two sets derive the same partition count from the smaller size rounded down
    to a power of two, so signatures are generated at every such level that a smaller matching set could have.
    """
    # Low thresholds produce long prefixes, which have too many higher-order combinations to be worth enumerating.
    active_limits = [
        limit
        for k, limit in enumerate(class_limits, start=2)
        if sum(range(k)) * (100 - percent) <= percent
    ]
    order = np.lexsort((tokens, doc_freqs))
    tokens = tokens[order]
    classes = np.searchsorted(active_limits, doc_freqs[order])
    min_overlap = -(-size * percent // 100)
    # A class-k partition can have k - 1 common tokens without a signature. Keep their total below half the overlap.
    slack_per_partition = max(sum(range(len(active_limits) + 1)), 1)
    results = []
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_partitions = (percent << level) // (200 * slack_per_partition)
        results.extend(
            _combinations(
                tokens,
                classes if num_partitions else 0 * classes,
                max(num_partitions, 1),
                min_overlap,
                level,
            )
        )
    signatures, max_overlaps = zip(*results)
    return np.concatenate(signatures), np.concatenate(max_overlaps)


def _combinations(
    tokens: np.ndarray,
    classes: np.ndarray,
    num_partitions: int,
    min_overlap: int,
    level: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Combine each prefix token ``i`` with every choice of ``classes[i]`` earlier tokens in its class and partition."""
    group_ids = classes * num_partitions + (
        (tokens >> np.uint64(32)) % np.uint64(num_partitions)
    ).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = ranges(0, np.diff(run_offsets(group_ids[order])))
    is_mismatch = np.empty(len(tokens), bool)
    is_mismatch[order] = rank_in_group >= classes[order]
    max_overlap = len(tokens) - (np.cumsum(is_mismatch) - is_mismatch)

    indices = np.flatnonzero((is_mismatch & (max_overlap >= min_overlap))[order])
    tokens = tokens[order]
    classes = classes[order]
    max_overlap = max_overlap[order][indices]
    hashes = mix64(tokens[indices] + np.uint64(level))
    for num_chosen in range(classes.max(initial=0) + 1):
        is_complete = classes[indices] == num_chosen
        yield hashes[is_complete], max_overlap[is_complete]
        num_choices = np.where(is_complete, 0, rank_in_group[indices])
        indices = ranges(indices - num_choices, num_choices)
        max_overlap = np.repeat(max_overlap, num_choices)
        hashes = mix64(np.repeat(hashes, num_choices) + tokens[indices])
