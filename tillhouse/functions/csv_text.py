"""Parse CSV text into records and fields.

A quote opens a quoted field only at the start of the field. Inside it, a doubled quote is an
escaped quote, and commas and line breaks are literal. Lines end in LF or CRLF. The patterns don't
backtrack, so matching takes linear time and constant stack space regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = '(?>[^"]*)(?:""[^"]*)*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
_QUOTE_TOKEN_PATTERN = rf'(?<![^,\n]){_QUOTED_FIELD_PATTERN}|(?<=[^,\n])"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|{_QUOTE_TOKEN_PATTERN}|\r(?!\n))++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheet programs add to files."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def has_closed_quotes(text: Column) -> Column:
    """Check whether every quoted field is closed. An unclosed one indicates a truncated file."""
    return text.rlike(rf'^(?:[^"]+|{_QUOTE_TOKEN_PATTERN})*+\z')


def trim_to_complete_records(text: Column) -> Column:
    """Truncate ``text`` before the record with an unclosed quote, if there is one."""
    return F.regexp_extract(text, rf"^(?:(?:{_RECORD_PATTERN})?+(?:\r?\n|\z))*+", 0)


def records(text: Column) -> Column:
    """Split ``text`` into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def header(text: Column) -> Column:
    """Return the fields of the first record, or null if there are no records."""
    return fields(F.regexp_substr(text, F.lit(_RECORD_PATTERN)))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field. Text after the closing quote is malformed but preserved."""
    content, trailing = (
        F.regexp_extract(field, f'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), trailing)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
