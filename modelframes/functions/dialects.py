"""Column expressions for parsing uploaded CSV in the plain and quoted dialects.

Spark's CSV reader requires the same header in all files, and reads each file in a single task in multiline mode. These
expressions support mixed headers, file splits, and CSV text stored in a table column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframes.functions.text import split_fields, split_lines, split_trimmed_fields

# Matches a quoted field up to, but excluding, its closing quote. No pattern backtracks, so matching takes linear time.
_QUOTED_FIELD_PREFIX = r' *+"(?:[^"]++|"")*+'
_OPTIONAL_QUOTED_FIELD = f'(?:{_QUOTED_FIELD_PREFIX}"?)?+'
_RECORD_PATTERN = (
    rf"{_OPTIONAL_QUOTED_FIELD}[^,\n]*+(?:,{_OPTIONAL_QUOTED_FIELD}[^,\n]*+)*+"
)


class Dialect:
    """Unquoted CSV: each line is a record, each comma is a delimiter, and spaces around fields are ignored."""

    quote: str | None = None

    def records(self, text: Column) -> Column:
        """Split LF or CRLF text into non-blank records. Null text returns an empty array."""
        return split_lines(text)

    def values(self, record: Column) -> Column:
        return split_trimmed_fields(record)

    def fields(self, record: Column) -> Column:
        """Split a record like ``values``, but possibly untrimmed, for parsers that tolerate surrounding spaces."""
        return split_fields(record)

    def first_field(self, record: Column) -> Column:
        return F.substring_index(record, ",", 1)

    def ends_within_quotes(self, record: Column) -> Column:
        return F.lit(False)

    def record_of(self, values: Column) -> Column:
        return F.array_join(values, ",")

    def tidied(self, record: Column) -> Column:
        """Normalize a record to the format that ``record_of`` produces."""
        return F.regexp_replace(F.trim(record), " *, *", ",")


class QuotedDialect(Dialect):
    """RFC 4180 CSV: quoted fields preserve commas, line breaks and spaces, and escape inner quotes by doubling them.

    A quote is only special at the start of a field, so ``5" pot`` is plain text. A field with text after its closing
    quote is read literally.
    """

    quote = '"'

    def records(self, text: Column) -> Column:
        raw_records = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_RECORD_PATTERN), 0
        )
        return F.filter(
            F.transform(raw_records, without_return),
            lambda record: F.trim(record) != "",
        )

    def values(self, record: Column) -> Column:
        def unquote(field: Column) -> Column:
            unescaped = F.replace(
                field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(
                field.rlike(rf'\A{_QUOTED_FIELD_PREFIX}"\z'), unescaped
            ).otherwise(field)

        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_OPTIONAL_QUOTED_FIELD}[^,]*+)"), 1
        )
        return F.transform(raw_fields, lambda field: unquote(F.trim(field)))

    def fields(self, record: Column) -> Column:
        return self.values(record)

    def first_field(self, record: Column) -> Column:
        return F.get(self.values(record), 0)

    def ends_within_quotes(self, record: Column) -> Column:
        return record.rlike(
            rf"\A(?:{_OPTIONAL_QUOTED_FIELD}[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z"
        )

    def record_of(self, values: Column) -> Column:
        def quote_if_needed(value: Column) -> Column:
            quoted = F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
            return F.when(value.rlike(r'[",\r\n]|\A | \z'), quoted).otherwise(value)

        return F.array_join(F.transform(values, quote_if_needed), ",")

    def tidied(self, record: Column) -> Column:
        return self.record_of(self.values(record))


PLAIN, QUOTED = Dialect(), QuotedDialect()


def without_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.regexp_replace(line, r"\r\z", "")
