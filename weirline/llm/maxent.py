"""A maximum-entropy model of word sequences, with feature hashing and a hierarchical softmax.

Words are the leaves of a tree of frequency classes, and a word's probability is the product of the branch
probabilities along its path. Each branch decision is a small softmax that adds one weight row per context feature
to the unigram logits, so a model with zero weights is the unigram model. Features hash whole preceding words
together with the class making the decision, so the weight matrix does not grow with the corpus.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from weirline.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, ranges

BATCH_TOKENS = 2048
# Added to each row's update count to damp its first gradient steps.
_PRIOR_UPDATES = 50
# Clip logits so that float32 exponentials neither overflow nor underflow to zero.
_LOGIT_LIMIT = 60
_START_TOKEN = np.uint64(1)
_CACHE_LINE = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model size and feature configuration.

    Each context lists the offsets of the preceding words it uses: ``(1,)`` and ``(1, 2)`` give bigram and
    trigram features, and ``(2,)`` gives a skip-gram feature. Each context has its own ``2 ** bits`` weight rows.
    A class has ``branching`` children, which are words or smaller classes.
    """

    branching: int = 16
    bits: int = 17
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))

    def __post_init__(self):
        if self.branching < 2 or self.branching % 2:
            raise ValueError("The branching must be even")

    @property
    def rows(self) -> int:
        return len(self.contexts) << self.bits

    def features(self, words: Ragged) -> np.ndarray:
        """Return a weight row index for each context and token position, from the preceding words' 64-bit hashes."""
        positions = ranges(0, words.lengths)
        hashes = words.values.view(np.uint64)
        features = np.empty((len(self.contexts), len(positions)), np.int32)
        for context_idx, offsets in enumerate(self.contexts):
            key = np.zeros(len(positions), np.uint64)
            for offset in offsets:
                key += np.where(
                    positions >= offset, np.roll(hashes, offset), _START_TOKEN
                )
                key *= GOLDEN_RATIO_64
            features[context_idx] = (key >> np.uint64(64 - self.bits)) + np.uint64(
                context_idx << self.bits
            )
        return features


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree in which frequent symbols have shorter paths.

    Nodes are numbered symbols first, then classes. ``parents`` holds each node's parent class (-1 for the root), and
    ``slots`` its child index. ``logits`` has a row per class, with the log of each child's fraction of the class mass.
    """

    parents: np.ndarray
    slots: np.ndarray
    logits: np.ndarray

    @classmethod
    def of(
        cls, masses: np.ndarray, sort_keys: np.ndarray, branching: int
    ) -> "ClassTree":
        """Build the tree bottom-up, with symbols at their Huffman depths and siblings grouped by ``sort_keys``."""
        depths, n_classes = _huffman_depths(masses, branching)
        parents, slots = np.full((2, len(masses) + n_classes), -1, np.int32)
        child_probs = np.zeros((n_classes, branching))
        n_created = 0
        class_nodes = np.empty(0, np.int64)
        weights, keys = (
            np.append(column, np.zeros(n_classes)) for column in (masses, sort_keys)
        )
        for depth in range(depths.max(), 0, -1):
            nodes = np.append(np.flatnonzero(depths == depth), class_nodes)
            nodes = nodes[np.argsort(keys[nodes], kind="stable")]
            parents[nodes], slots[nodes] = np.divmod(
                n_created * branching + np.arange(len(nodes)), branching
            )
            child_probs[parents[nodes], slots[nodes]] = weights[nodes]
            class_ids = parents[nodes[::branching]]
            class_nodes = len(masses) + class_ids
            n_created = n_created + len(class_ids)
            weights[class_nodes], keys[class_nodes] = (
                child_probs[class_ids].sum(axis=1),
                keys[nodes[::branching]],
            )
        child_probs /= child_probs.sum(axis=1, keepdims=True)
        return cls(
            parents, slots, np.log(np.maximum(child_probs, 1e-300)).astype(np.float32)
        )

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the position in ``symbols``, the class and the child slot of each decision on the symbols' paths."""
        steps = []
        positions = np.arange(len(symbols))
        nodes = symbols
        class_offset = len(self.parents) - len(self.logits)
        while len(nodes):
            class_ids = self.parents.take(nodes)
            steps.append((positions, class_ids, self.slots.take(nodes)))
            is_below_root = class_ids < len(self.logits) - 1
            positions = positions[is_below_root]
            nodes = class_ids[is_below_root] + class_offset
        return tuple(map(np.concatenate, zip(*steps)))


def _huffman_depths(masses: np.ndarray, branching: int) -> tuple[np.ndarray, int]:
    """Return each symbol's Huffman depth and the number of classes, by repeatedly merging the lowest-weight nodes."""
    n_classes = max(-(-(len(masses) - 1) // (branching - 1)), 1)
    heap = sorted(zip(masses.tolist(), range(len(masses))))
    children = []
    for remaining_merges in reversed(range(n_classes)):
        weights, nodes = zip(
            *[
                heapq.heappop(heap)
                for _ in range(len(heap) - remaining_merges * (branching - 1))
            ]
        )
        heapq.heappush(heap, (sum(weights), len(masses) + len(children)))
        children.append(list(nodes))
    depths = np.zeros(len(masses) + n_classes, np.int64)
    for class_id in reversed(range(n_classes)):
        depths[children[class_id]] = depths[len(masses) + class_id] + 1
    return depths[: len(masses)], n_classes


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model, consisting of its configuration, symbol tree and weight matrix."""

    shape: ModelConfig
    tree: ClassTree
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, shape: ModelConfig, masses: np.ndarray, sort_keys: np.ndarray
    ) -> "MaxEnt":
        """Create a unigram model, where each symbol's probability is proportional to its mass regardless of context."""
        tree = ClassTree.of(masses, sort_keys, shape.branching)
        return cls(shape, tree, np.zeros((shape.rows, shape.branching), np.float32))

    def log_probabilities(
        self, features: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context features."""
        log_probs, (unigram_factors, weight_factors) = (
            np.zeros(len(symbols)),
            self._factors,
        )
        for positions, class_ids, rows, targets in self._batches(features, symbols):
            exp_logits = unigram_factors.take(class_ids, axis=0)
            for context_rows in rows:
                exp_logits *= weight_factors.take(context_rows, axis=0)
            np.add.at(
                log_probs,
                positions,
                np.log(
                    exp_logits.take(targets).astype(float)
                    / np.einsum("ij->i", exp_logits)
                ),
            )
        return log_probs

    def learned_from(
        self, features: np.ndarray, symbols: np.ndarray, rate: float
    ) -> tuple["MaxEnt", np.ndarray]:
        """Run one epoch of shuffled mini-batch SGD and return the new model and each weight row's update count.

        A row's learning rate decays with the square root of its update count. It is also divided by its context's
        largest offset, since distant words are less informative and their rows are noisier.
        """
        weights = _align_to_cache_line(self.weights)
        update_counts = np.zeros(self.shape.rows, np.float32)
        context_rates = np.array(
            [[rate / max(offsets)] for offsets in self.shape.contexts], np.float32
        )
        order = np.random.default_rng(0).permutation(len(symbols))
        for _, class_ids, rows, targets in self._batches(
            features.take(order, axis=1), symbols[order]
        ):
            batch_weights = weights.take(rows, axis=0)
            gradient = self.tree.logits.take(class_ids, axis=0)
            for context_weights in batch_weights:
                gradient += context_weights
            np.exp(
                np.clip(gradient, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=gradient),
                out=gradient,
            )
            # The gradient stays scaled by the softmax denominator, which is divided out in the step size.
            exp_sums = np.einsum("ij->i", gradient)
            gradient.ravel()[targets] -= exp_sums
            old_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), np.float32(1))
            new_counts = update_counts.take(rows)
            deltas = np.einsum(
                "ci,ij->cij",
                -context_rates / exp_sums / np.sqrt(new_counts + _PRIOR_UPDATES),
                gradient,
            )
            _add_to_rows(
                weights,
                rows.ravel(),
                batch_weights,
                deltas,
                np.flatnonzero(new_counts - old_counts > 1),
            )
        return replace(self, weights=weights), update_counts

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Precomputed exponentials of the logits and weights, so scoring multiplies rows instead of calling ``exp``."""
        limit = _LOGIT_LIMIT / len(self.shape.contexts)
        return _align_to_cache_line(np.exp(self.tree.logits)), _align_to_cache_line(
            np.exp(self.weights.clip(-limit, limit))
        )

    @cached_property
    def class_keys(self) -> np.ndarray:
        """Per-class hash keys, XORed with the feature indices to select the weight rows for a decision."""
        hashes = mix64(np.arange(1, len(self.tree.logits) + 1, dtype=np.uint64))
        return (hashes >> np.uint64(64 - self.shape.bits)).astype(np.intp)

    def _batches(
        self, features: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the symbol positions, class ids, weight rows and flat target indices of each batch's decisions."""
        for start in range(0, len(symbols), BATCH_TOKENS):
            positions, class_ids, slots = self.tree.choices(
                symbols[start : start + BATCH_TOKENS]
            )
            rows = features.take(positions + start, axis=1) ^ self.class_keys.take(
                class_ids
            )
            yield positions + start, class_ids, rows, np.arange(
                len(slots)
            ) * self.shape.branching + slots


def _align_to_cache_line(table: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so reading a row touches as few cache lines as possible."""
    buffer = np.empty(table.nbytes + _CACHE_LINE, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][: table.nbytes]
        .view(table.dtype)
        .reshape(table.shape)
    )
    aligned[:] = table
    return aligned


def _add_to_rows(
    table: np.ndarray,
    rows: np.ndarray,
    current_values: np.ndarray,
    deltas: np.ndarray,
    duplicate_indices: np.ndarray,
) -> None:
    """Add deltas to rows in place, given freshly read ``current_values``. Only duplicate rows need a scatter-add."""
    width = table.shape[1]
    row_dtype = np.dtype((np.void, table[0].nbytes))
    deltas = deltas.reshape(-1, width)
    duplicate_deltas = deltas.take(duplicate_indices, axis=0)
    deltas[duplicate_indices] = 0
    deltas += current_values.reshape(-1, width)
    table.view(row_dtype).put(rows, deltas.view(row_dtype))
    # View each pair of weights as one complex number to halve the number of scattered elements.
    flat_indices = rows[duplicate_indices, None] * (width // 2) + np.arange(width // 2)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        duplicate_deltas.view(np.complex64).ravel(),
    )
