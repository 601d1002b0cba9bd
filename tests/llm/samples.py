"""Synthetic test data: pseudo-word prose, low-quality text and edge cases."""

import random
import re
import string

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ba ko mi tu ren sal ël ño vi dor ash que".split()
WORDS = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Four Words Only Here",
    "it's 12,5%  off!\n\nDon't miss it.\r\n\tNow <|endoftext|> ",
    "ΣΊΣΥΦΟΣ İstanbul é 日本語のテキスト 🙂👩‍👩‍👧 \x00\x1f\x85",
    "same " * 300,
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size digest group component_id n_shingles label score verdict severity toxic kept ids start length offset "
    "sequence_id salt rank token count slice marks original node turn greatest"
).split()

tricky_texts = st.lists(
    st.sampled_from(
        [
            *" \n\t\r.,!?'sa",
            "  ",
            " the",
            "Word",
            "'ll",
            "é",
            " é",
            "́",
            " ",
            "　",
            "1",
            "日",
        ]
    )
    | st.characters(codec="utf-8", max_codepoint=0x7FF),
    max_size=30,
).map("".join)


def prose(rng: random.Random, length: int) -> str:
    return " ".join(rng.choices(WORDS, k=length))


def junk(rng: random.Random, length: int) -> str:
    words = prose(rng, length).split()
    return rng.choice(
        ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)]
    )


def make_long_text() -> str:
    """Generate a text longer than one block."""
    return prose(random.Random(99), 150_000)


def words_in(text: str | None, *, lower: bool = False) -> list[str]:
    normalised = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalised)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, adding columns that the operators must ignore."""
    return with_conflicting_columns(
        table(spark, list(rows), "doc_id bigint, text string").repartition(3)
    )


def make_labelled_corpus(n_docs: int = 600) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality label) rows in which every fourth text is low quality."""
    rng = random.Random(5)
    return [
        (i, (prose if i % 4 else junk)(rng, rng.randint(25, 150)), int(i % 4 > 0))
        for i in range(n_docs)
    ]
