"""Parse and format individual CSV records in a string column.

``from_csv`` requires a schema up front and doesn't expose a record's field count, so records whose
header is only known from the data are split here instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Matches a comma and the following field. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Matches any complete comma-terminated fields followed by an unclosed quoted field.
_UNCLOSED_FIELD_PATTERN = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def split_record(record: Column) -> Column:
    """Split a CSV record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def ends_in_quotes(line: Column, *, begins_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line.

    Set ``begins_inside`` if the line starts inside a quoted field.
    """
    continuation_pattern = f'{_QUOTED_TEXT}(?:\\z|"[^,]*+,{_UNCLOSED_FIELD_PATTERN})'
    has_unclosed_quote = line.rlike(
        r"\A" + (continuation_pattern if begins_inside else _UNCLOSED_FIELD_PATTERN)
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(begins_inside)


def to_quoted_csv_line(fields: Sequence[Column]) -> Column:
    """Format fields as a fully quoted CSV record ending in a line feed. Nulls become empty fields."""
    escaped_fields = [
        replace(coalesce(field, lit("")), lit('"'), lit('""')) for field in fields
    ]
    return concat(lit('"'), concat_ws('","', *escaped_fields), lit('"\n'))
