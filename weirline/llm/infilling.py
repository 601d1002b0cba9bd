"""Fill-in-the-middle (FIM): move a text's middle span to the end so that a left-to-right model learns infilling.

Texts are split at unit boundaries, where a unit is a run of ASCII letters or any other single character. To avoid
tokenising whole texts, each is divided into content-defined chunks with a cached summary: unit count, character
count, and whether the chunk starts and ends with a letter. Prefix sums over the summaries give the text's unit
count and the chunk containing each split point, so only that chunk is scanned. See Bavarian et al., "Efficient
Training of Language Models to Fill in the Middle" (2022), for the PSM and SPM formats.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    greatest,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from weirline.llm.arrays import Ragged, lengths_to_offsets
from weirline.llm.chunking import Chunker, ChunkCache
from weirline.llm.corpus import select_document_texts
from weirline.llm.tasks import block_boundaries
from weirline.session import distribute_library

PLAIN, PSM, SPM = "plain", "psm", "spm"
CACHE_BYTES = 32 << 20
# Chunk summary, packed into one 64-bit integer.
_SUMMARY_DTYPE = np.dtype(
    [
        ("units", "u2"),
        ("chars", "u2"),
        ("begins_in_letter", "u2"),
        ("ends_in_letter", "u2"),
    ]
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    They must not overlap each other or themselves, or a sentinel and its adjacent text could form a false match.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        has_overlap = any(
            b.startswith(a[offset:])
            for a, b in product(tokens, tokens)
            for offset in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(tokens, 2)):
            raise ValueError(f"The sentinels {tokens} overlap")


def fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    chunker: Chunker = Chunker(),
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Apply FIM, returning ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use SPM (suffix first). The two split
    points and the format are derived deterministically from the SHA-256 of ``<seed>:<doc_id>``. Equal split points
    give an empty middle. A text is left unchanged, with null lengths, if it is null or empty, contains a sentinel
    or has a null id.

    Requires no shuffle and returns one row per input row, including duplicates. Empty input gives empty output.
    Texts are never truncated, and other columns are dropped. ``chunker`` and ``cache_bytes``, the cache size per
    task, affect only performance.
    """
    if chunker.longest > np.iinfo(_SUMMARY_DTYPE["chars"]).max:
        raise ValueError("Chunks must be shorter than 64 KiB")
    distribute_library(docs.sparkSession)

    @arrow_udf("n bigint, prefix_chars bigint, middle_chars bigint")
    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(summarise_chunks, cache_bytes)
        for texts, *columns in batches:
            random_ints, bounds = np.column_stack(columns), block_boundaries(
                pc.binary_length(texts).to_numpy()
            )
            splits = np.hstack(
                [
                    locate_cuts(
                        texts[start:end], random_ints[start:end], chunker, cache
                    )
                    for start, end in bounds
                ]
            )
            yield pa.StructArray.from_arrays(
                list(splits), ["n", "prefix_chars", "middle_chars"]
            )

    text, form = col("text"), col("form")
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    random_ints = [
        zeroifnull(conv(substring("digest", pos, 8), 16, 10).cast("bigint"))
        for pos in range(1, 32, 8)
    ]
    has_sentinel = greatest(
        *[text.contains(sentinel) for sentinel in astuple(sentinels)]
    )
    is_plain = (
        col("doc_id").isNull()
        | (random_ints[2] % 100 >= percent)
        | (text == "")
        | has_sentinel
    )
    form_expr = (
        when(is_plain, PLAIN)
        .when(random_ints[3] % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    with_digest = select_document_texts(docs).withColumn("digest", digest)
    with_splits = with_digest.withColumns(
        {"cuts": compute_splits(text, *random_ints[:2]), "form": form_expr}
    )
    lengths = [
        when(form != PLAIN, col("cuts")[name]).alias(name)
        for name in ("prefix_chars", "middle_chars")
    ]
    return with_splits.select(
        "doc_id",
        "cuts.n",
        form,
        *lengths,
        _format_fim_text(text, form, *lengths, sentinels).alias("text"),
    )


def _format_fim_text(
    text: Column,
    form: Column,
    prefix_chars: Column,
    middle_chars: Column,
    sentinels: Sentinels,
) -> Column:
    prefix = lit(sentinels.prefix), left(text, prefix_chars)
    middle = lit(sentinels.middle), substr(text, prefix_chars + 1, middle_chars)
    suffix = lit(sentinels.suffix), substr(text, prefix_chars + middle_chars + 1)
    return (
        when(form == PSM, concat(*prefix, *suffix, *middle))
        .when(form == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def restore(text: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` returned by ``fill_in_middle``."""

    def extract_segments(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column]:
        first_segment = substr(
            substring_index(text, second_sentinel, 1), lit(len(first_sentinel) + 1)
        )
        return first_segment, substring_index(
            substring_index(text, second_sentinel, -1), sentinels.middle, 1
        )

    middle = substring_index(text, sentinels.middle, -1)
    psm_prefix, psm_suffix = extract_segments(sentinels.prefix, sentinels.suffix)
    spm_suffix, spm_prefix = extract_segments(sentinels.suffix, sentinels.prefix)
    return (
        when(form == PSM, concat(psm_prefix, middle, psm_suffix))
        .when(form == SPM, concat(spm_prefix, middle, spm_suffix))
        .otherwise(text)
    )


def _beginnings(chunks: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-byte masks for letters, character starts and unit starts, treating each chunk independently."""
    data = chunks.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_char_start = (data & 0xC0) != 0x80
    continues_unit = is_letter & np.roll(is_letter, 1)
    continues_unit[chunks.offsets[:-1]] = False
    return is_letter, is_char_start, is_char_start & ~continues_unit


def summarise_chunks(chunks: Ragged) -> np.ndarray:
    """Return a packed summary of each UTF-8 chunk. A character is counted in the chunk containing its first byte."""
    is_letter, is_char_start, is_unit_start = _beginnings(chunks)
    counts = chunks.sums(is_unit_start), chunks.sums(is_char_start)
    boundary_flags = is_letter[chunks.offsets[:-1]], is_letter[chunks.offsets[1:] - 1]
    return np.asarray(
        np.rec.fromarrays([*counts, *boundary_flags], _SUMMARY_DTYPE)
    ).view(np.int64)


def locate_cuts(
    texts: pa.Array, random_ints: np.ndarray, chunker: Chunker, cache: ChunkCache
) -> np.ndarray:
    """Locate each text's split points at the unit indices ``random_ints % (n + 1)``.

    Returns an array with three rows: the unit count ``n``, and the prefix and middle lengths in characters.
    """
    content = Ragged.from_bytes(texts)
    starts = chunker(content)
    chunks = Ragged(content.values, np.append(starts.values, len(content.values)))
    summaries = cache(chunks.to_bytes().to_pylist()).view(_SUMMARY_DTYPE)

    # Avoid double-counting a run of letters that continues from the previous chunk.
    continues_unit = summaries["begins_in_letter"] & np.roll(
        summaries["ends_in_letter"], 1
    )
    continues_unit[starts.offsets[:-1][starts.lengths > 0]] = 0
    units_before = lengths_to_offsets(summaries["units"] - continues_unit)
    chars_before = lengths_to_offsets(summaries["chars"])
    text_unit_offsets = units_before[starts.offsets]
    text_char_offsets = chars_before[starts.offsets]
    n = np.diff(text_unit_offsets)

    split_points = np.sort(random_ints % (n[:, None] + 1), axis=1)
    split_offsets = np.column_stack([text_char_offsets[1:]] * 2)
    is_inside = split_points < n[:, None]
    unit_indices = (text_unit_offsets[:-1, None] + split_points)[is_inside]
    chunk_ids = np.searchsorted(units_before, unit_indices, "right") - 1
    local_offsets = _chars_before_unit(
        chunks.take(chunk_ids),
        unit_indices - units_before[chunk_ids] + continues_unit[chunk_ids],
    )
    split_offsets[is_inside] = chars_before[chunk_ids] + local_offsets
    return np.stack(
        [
            n,
            split_offsets[:, 0] - text_char_offsets[:-1],
            split_offsets[:, 1] - split_offsets[:, 0],
        ]
    )


def _chars_before_unit(chunks: Ragged, unit_indices: np.ndarray) -> np.ndarray:
    """Return the character offset of the given unit within each chunk."""
    _, char_starts, unit_starts = map(np.flatnonzero, _beginnings(chunks))
    chunk_starts = chunks.offsets[:-1]
    byte_offsets = unit_starts[
        np.searchsorted(unit_starts, chunk_starts) + unit_indices
    ]
    return np.searchsorted(char_starts, byte_offsets) - np.searchsorted(
        char_starts, chunk_starts
    )
