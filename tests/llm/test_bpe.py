"""Test the BPE transducer against tiktoken and the streaming decoder against Python's UTF-8 decoder."""

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_long_text, tricky_texts
from tests.support import sort_rows, collect_sorted_rows, table
from weirline.llm.bpe import (
    SPLIT_PATTERN,
    Transducer,
    decode_ids,
    encode_texts,
    load_codec,
    parse_ranks,
    pretokenize,
)
from weirline.llm.tokenizing import resolve_vocabulary_path
from weirline.llm.utf8 import TokenDecoder

RANKS_PATH = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
RANK_FILE = Path(RANKS_PATH).read_bytes()
RANKS = parse_ranks(RANK_FILE)
REFERENCE_ENCODING = tiktoken.Encoding(
    "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
SHORT_TOKENS = [
    bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
]


@settings(deadline=None, max_examples=400)
@given(st.lists(tricky_texts, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    codec = load_codec(RANK_FILE)
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == list(
        map(REFERENCE_ENCODING.encode_ordinary, texts)
    )
    assert codec.decode(ids) == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(SHORT_TOKENS), unique=True),
    st.text("ab", min_size=1, max_size=40),
)
def test_transducer_respects_any_merge_order_with_small_transition_cache(tokens, text):
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    reference = tiktoken.Encoding(
        "drawn", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert Transducer(ranks, most_transitions=5).encode_piece(
        text.encode()
    ) == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_all_non_ascii_code_points():
    characters = [
        chr(code) for code in range(0x80, 0x110000) if not 0xD800 <= code < 0xE000
    ]
    matcher = tiktoken.Encoding(
        "finder",
        pat_str=r"[\p{L}\p{N}\s]",
        mergeable_ranks=SINGLE_BYTES,
        special_tokens={},
    )
    alnum_or_space = bytes(matcher.encode_ordinary("".join(characters))).decode()
    assert (
        "".join(
            character
            for character in characters
            if len(pretokenize(f"!{character}")) == 2
        )
        == alnum_or_space
    )
    texts = ["a\u0558's x", " \U000323b0\U000323b1日本 1\U00011de0'll"]
    assert [
        row.tolist() for row in load_codec(RANK_FILE).encode(pa.array(texts))
    ] == REFERENCE_ENCODING.encode_batch(texts)


def test_transducer_emits_tokens_incrementally_for_long_piece():
    transducer = Transducer(RANKS)
    piece = "internationalisation" * 200 + "a" * 2000
    ids = []
    state = transducer.start
    for byte in piece.encode():
        state = transducer.feed(state, bytes([byte]), ids)
        assert len(transducer.held(state)) <= 8
    assert [*ids, *transducer.held(state)] == REFERENCE_ENCODING.encode_ordinary(piece)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5"
            ),
            max_size=5,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = TokenDecoder({rank: token for token, rank in SINGLE_BYTES.items()})
    assert "".join(decoder.stream(chunks)) == b"".join(map(bytes, chunks)).decode(
        errors="replace"
    )


def test_decoder_buffers_incomplete_multibyte_character():
    chunks = [[RANKS[bytes([byte])]] for byte in "a🙂".encode()]
    assert list(load_codec(RANK_FILE).decoder.stream(chunks)) == ["a", "", "", "", "🙂"]
    with pytest.raises(ValueError, match="no token"):
        list(load_codec(RANK_FILE).decoder.stream([[10**6]]))


def test_dataframe_encode_and_decode_handle_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text()]),
        (None, "no id"),
        (3, "one"),
    ]
    encoded = encode_texts(documents(spark, rows), RANKS_PATH)
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""))
        for doc_id, text in rows
    )
    assert collect_sorted_rows(decode_ids(encoded, RANKS_PATH)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_sorted_rows(
        decode_ids(table(spark, [(1, None)], "doc_id int, ids array<int>"), RANKS_PATH)
    ) == [(1, "")]
    assert collect_sorted_rows(encode_texts(documents(spark, []), RANKS_PATH)) == []
