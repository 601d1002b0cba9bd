"""Tests for chunked tokenization, the token store and sequence packing, checked against whole-text encoding."""

import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    tricky_texts,
)
from tests.support import sort_rows, collect_sorted_rows, table
from weirline.llm.packing import (
    assemble_sequences,
    split_documents,
    solve_subset_sum,
    minimum_slack_patterns,
    place_pieces,
)
from weirline.llm.token_store import (
    fetch_document,
    read_manifest,
    read_token_store,
    write_token_store,
)
from weirline.llm.tokenizing import (
    ChunkEncoder,
    HuggingFaceTokenizer,
    load_encoder,
    resolve_vocabulary_path,
)
from weirline.session import overriding

BYTES = resolve_vocabulary_path("byte_bpe_50k.json")
WORDS = resolve_vocabulary_path("word_bpe_49k.json")


@cache
def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpacked(id_bytes: bytes) -> list[int]:
    return np.frombuffer(id_bytes, "<u4").tolist()


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(deadline=None, max_examples=400)
@given(st.lists(tricky_texts, min_size=1, max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(path, texts):
    encoder = load_encoder(Path(path).read_bytes())
    assert isinstance(encoder, ChunkEncoder)
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == [
        reference_token_ids(path, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids():
    encoder = ChunkEncoder(
        HuggingFaceTokenizer(Path(BYTES).read_bytes()).encode_chunks, memo_bytes=2000
    )
    for seed in range(5):
        text = prose(random.Random(seed), 200)
        assert encoder(pa.array([text])).values.tolist() == reference_token_ids(
            BYTES, text
        )


def test_small_cache_holds_many_words_and_encodes_misses_in_batches():
    batch_sizes = []

    def encode_numbers(chunks):
        batch_sizes.append(len(chunks))
        return [int(chunk).to_bytes(4, "little") for chunk in chunks]

    encoder = ChunkEncoder(encode_numbers, memo_bytes=3 << 20)
    numbers = list(range(100_000))
    for expected in (numbers[::2], numbers, [], numbers[::-1]):
        assert (
            encoder(
                pa.array(["".join(f" {number}" for number in expected)])
            ).values.tolist()
            == expected
        )
    assert sum(batch_sizes) == len(numbers) and max(batch_sizes) < 10_000


def test_cache_is_within_byte_limit_after_every_call():
    encoder = ChunkEncoder(lambda chunks: [bytes(4)] * len(chunks), 1 << 20)
    baseline_bytes = pa.total_allocated_bytes()
    for letter in "abc":
        encoder(pa.array([" ".join(f"{letter}{number}" for number in range(100_000))]))
        assert pa.total_allocated_bytes() - baseline_bytes <= 1 << 20


def test_unknown_tokenizer_type_falls_back_to_whole_text_encoding():
    config = json.loads(Path(BYTES).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    texts = ["One.\nTwo, three", ""]
    expected = [Tokenizer.from_str(config_json).encode(text).ids for text in texts]
    assert [
        ids.tolist() for ids in load_encoder(config_json.encode())(pa.array(texts))
    ] == expected


def test_token_store_round_trips_documents_in_order(spark, tmp_path):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, make_long_text(), *[prose(rng, 30) for _ in range(400)]],
            start=-5,
        )
    )
    docs = documents(spark, [*texts.items(), (9, texts[9]), (10, ""), (None, "no id")])
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_store(docs, str(tmp_path), WORDS, end_id=2)
    assert read_manifest(spark, str(tmp_path)).count() > 1
    # Simulate a partial shard left by a failed task attempt.
    (tmp_path / "shards" / "stray.tokens").write_bytes(b"half a shard")

    ids = [[*reference_token_ids(WORDS, text), 2] for text in texts.values()]
    stored_rows = [
        (*row[:3], unpacked(row[3]))
        for row in collect_sorted_rows(read_token_store(spark, str(tmp_path)))
    ]
    assert stored_rows == list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert fetch_document(spark, str(tmp_path), 200).tolist() == ids[205]
    assert fetch_document(spark, str(tmp_path), 9999) is None
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), WORDS, end_id=2)


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path
):
    rng = random.Random(1)
    phrases = [prose(rng, 8) for _ in range(40)]
    texts = [" ".join(rng.sample(phrases, 4)) for _ in range(600)]
    write_token_store(
        documents(spark, enumerate(texts)), str(tmp_path), WORDS, end_id=2
    )
    size_without_dictionary = sum(
        len(
            zstandard.compress(
                np.array(reference_token_ids(WORDS, text), "<u2").tobytes()
            )
        )
        for text in texts
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("shards/*"))
        < 0.5 * size_without_dictionary
    )

    (dictionary_path,) = tmp_path.glob("*.zdict")
    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="dictionary"):
        fetch_document(spark, str(tmp_path), 0)


def test_dictionary_sample_excludes_long_texts(spark, tmp_path):
    rng = random.Random(2)
    texts = [*[prose(rng, 3000)] * 200, *[prose(rng, 100) for _ in range(40)]]
    write_token_store(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        WORDS,
        end_id=2,
        dictionary_sample=40,
    )
    (dictionary_path,) = tmp_path.glob("*.zdict")
    assert dictionary_path.stat().st_size > 0
    assert read_token_store(spark, str(tmp_path)).count() == len(texts)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_store_handles_empty_or_null_input_with_32_bit_end_id(
    spark, tmp_path, rows
):
    write_token_store(documents(spark, rows), str(tmp_path), WORDS, end_id=70_000)
    assert [
        unpacked(row[3])
        for row in collect_sorted_rows(read_token_store(spark, str(tmp_path)))
    ] == [[70_000]] * len(rows)


@settings(deadline=None)
@given(st.lists(st.integers(1, 25), max_size=9), st.integers(0, 40))
def test_subset_sum_matches_brute_force_optimum(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_patterns_pack_tighter_than_first_fit():
    patterns = list(minimum_slack_patterns({4: 10**12, 3: 2 * 10**12}, capacity=10))
    assert patterns == [(Counter({4: 1, 3: 2}), 10**12)]


def test_every_token_is_packed_once_without_gaps(spark):
    rng, capacity = random.Random(2), 256
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        *[prose(rng, rng.randint(1, 90)) for _ in range(300)],
        *["one length"] * 200,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    placements = collect_sorted_rows(
        place_pieces(
            split_documents(documents(spark, rows), BYTES, 1, capacity), capacity
        )
    )

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTES, text), 1]
        pieces = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        expected += [
            (doc_id, start, len(piece), len(ids), piece) for start, piece in pieces
        ]
    assert [(*row[:4], unpacked(row[4])) for row in placements] == sort_rows(expected)

    sequence_lengths = Counter()
    for *_, length, _, _, sequence_id, offset in sorted(
        placements, key=lambda row: row[-2:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    assert len(sequence_lengths) <= sequence_lengths.total() / capacity + 3


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    lengths = {1: 9, 2: 7, 3: 13, 4: 8}
    pieces = [
        (doc_id, 0, length, np.full(length, doc_id, "<u4").tobytes())
        for doc_id, length in lengths.items()
    ]
    placements_df = place_pieces(
        table(spark, pieces, "doc_id bigint, start bigint, length bigint, ids binary"),
        16,
    )
    sequences = [
        (*row[1:4], unpacked(row[4]))
        for row in collect_sorted_rows(assemble_sequences(placements_df, 70_000, 16))
    ]
    assert sequences == [
        (13, [3], [0], [3] * 13 + [70_000] * 3),
        (16, [1, 2], [0, 9], [1] * 9 + [2] * 7),
        (8, [4], [0], [4] * 8),
    ]


def test_empty_input_produces_no_pieces(spark):
    assert (
        collect_sorted_rows(
            place_pieces(split_documents(documents(spark, []), BYTES, 1))
        )
        == []
    )
