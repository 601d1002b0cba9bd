"""Column expressions for free text and delimited lists."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_count,
    split,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)


def null_if_placeholder(text: Column, placeholders: Sequence[str] = ("",)) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*placeholders), text)


def capitalise(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of the substrings (case-sensitive)."""
    return reduce(or_, [text.contains(substring) for substring in substrings])


def categorise(
    text: Column, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category with a keyword in the text, or ``default`` if none match."""
    candidates = [
        when(contains_any(text, keywords), name)
        for name, keywords in categories.items()
    ]
    return coalesce(*candidates, lit(default))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count occurrences of a substring, including those inside longer words."""
    return regexp_count(text, lit(re.escape(substring)))


def digits_as_integer(text: Column, ignore: str) -> Column:
    """Remove the characters in ``ignore`` and parse the rest as a bigint. Return null unless 1 to 18 digits remain."""
    digits = translate(text, ignore, "")
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def split_list(text: Column, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, non-empty items. Null input returns an empty array."""
    items = split(coalesce(text, lit("")), re.escape(separator))
    return array_remove(transform(items, lambda item: trim(item)), "")
