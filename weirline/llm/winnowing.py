"""Document fingerprinting with the winnowing algorithm, using only built-in Spark functions.

A rolling hash is computed over every ``k`` consecutive tokens. The minimum of every ``window`` consecutive
hashes is selected with its position, taking the rightmost on ties. Two texts that share ``k + window - 1``
consecutive tokens are guaranteed to share a selected hash, while runs shorter than ``k`` never match. See
Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from weirline.llm.corpus import sanitise_text

# The low bits of a hash are replaced by its offset in the window, so a single comparison also breaks ties.
POSITION_BITS = 8
# Kana and Han are written without spaces, so each character is treated as a token.
_CJK_PATTERN = r"[\u3040-\u30FF\u3400-\u9FFF]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it per element."""
    return transform(array(value), body)[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _combine_hashes(
    prefix_hashes: Column, suffix_hashes: Column, prefix_span: int, suffix_span: int
) -> Column:
    """Combine the hashes of adjacent spans into a hash of ``prefix_span + suffix_span`` tokens per position."""
    count = greatest(size(suffix_hashes) - prefix_span, lit(0))
    aligned_hashes = F.slice(prefix_hashes, 1, count), F.slice(
        suffix_hashes, prefix_span + 1, count
    )
    return zip_with(
        *aligned_hashes,
        lambda prefix, suffix: _rotate_left(prefix, suffix_span).bitwiseXOR(suffix),
    )


def _rolling_hashes(tokens: Column, span: int) -> Column:
    """Compute the cyclic polynomial hash of every ``span`` consecutive tokens.

    The result matches a conventional rolling hash, but is built by repeatedly doubling the span.
    This takes a few array passes instead of one step per token.
    """
    if span == 1:
        return tokens
    if span % 2:
        return _combine_hashes(_rolling_hashes(tokens, span - 1), tokens, span - 1, 1)
    return _let(
        _rolling_hashes(tokens, span // 2),
        lambda hashes: _combine_hashes(hashes, hashes, span // 2, span // 2),
    )


@dataclass(frozen=True)
class WinnowingConfig:
    """Fingerprinting parameters. Tokens are split on ASCII whitespace and are not normalised."""

    k: int = 4
    window: int = 5

    def __post_init__(self):
        if not (1 <= self.k < 64 and 1 <= self.window <= 1 << POSITION_BITS):
            raise ValueError(
                f"k must be from 1 to 63, and window from 1 to {1 << POSITION_BITS}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a text's selected hashes in position order as ``array<struct<position int, hash bigint>>``.

        ``position`` is the k-gram's zero-based token offset. A text with fewer than ``k`` tokens forms one k-gram,
        and fewer than ``window`` k-grams form one window. Null or blank text gives an empty array, and long text
        is never truncated. The result is a single column expression, so it causes no column name collisions
        and produces no rows for an empty DataFrame.
        """
        words = split(
            regexp_replace(sanitise_text(text), _CJK_PATTERN, " $0 "),
            r"[\x20\x09-\x0D]+",
        )
        tokens = transform(array_remove(words, ""), lambda word: xxhash64(word))
        return _let(_let(tokens, self._gram_hashes), self._marks)

    def _gram_hashes(self, tokens: Column) -> Column:
        pad_length = when(size(tokens) > 0, self.k - size(tokens)).otherwise(0)
        padding = array_repeat(lit(0).cast("bigint"), pad_length)
        kgram_hashes = _let(
            concat(tokens, padding), lambda padded: _rolling_hashes(padded, self.k)
        )
        return transform(
            kgram_hashes, lambda kgram_hash: kgram_hash.bitwiseAND(-1 << POSITION_BITS)
        )

    def _marks(self, hashes: Column) -> Column:
        def find_argmin(end: Column) -> Column:
            """Return the position of the rightmost minimum hash in the window ending at ``end``."""
            tagged_hashes = [
                get(hashes, end - offset).bitwiseOR(offset)
                for offset in range(1, self.window)
            ]
            min_hash = (
                least(get(hashes, end), *tagged_hashes)
                if tagged_hashes
                else get(hashes, end)
            )
            return end - min_hash.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")

        last = size(hashes) - 1
        positions = array_distinct(
            transform(sequence(least(lit(self.window - 1), last), last), find_argmin)
        )
        selected = transform(
            positions,
            lambda pos: struct(pos.alias("position"), get(hashes, pos).alias("hash")),
        )
        return when(last >= 0, selected).otherwise(array())


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hash sets. Two empty fingerprints score 1.0."""
    intersection_size, union_size = (
        size(op(left["hash"], right["hash"])) for op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs (decimal position, hexadecimal hash)."""
    formatted = transform(
        fingerprint,
        lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"])),
    )
    return array_join(formatted, " ")
