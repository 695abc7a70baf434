"""Format-preserving pseudonymization of PII in text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.feistel import FeistelPermutation
from modelframes.llm.frames import unique_column_name
from modelframes.llm.personal_data import PII_PREFILTER_PATTERN, find_pii
from modelframes.llm.texts import make_text_udf, text_or_empty

_REPLACEMENT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def pseudonymize(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Replace PII with format-preserving pseudonyms and record their positions in ``pii_spans``.

    Detects card numbers, IBANs, social security numbers, dates and IP addresses that pass checksum or range validation,
    as well as phone numbers, email addresses, MAC addresses and credentials. A Feistel network keyed by ``secret``
    permutes each value within the valid values of its format. The pseudonym therefore has the same format, passes the
    same validation, differs from the original, and is consistent across occurrences regardless of punctuation. No
    lookup table or shuffle is needed. Length is preserved too, except for dates with a month name or no leading zeros.

    A credential is any value of at least six characters assigned to a key ending in a word such as password, secret or
    token. It extends to the closing quote or, if unquoted, to the next whitespace.

    An ambiguous date like 05/12/1984 is parsed month-first. An unambiguously day-first date like 25/12/1984 gets an
    unambiguously day-first pseudonym, which may differ from the pseudonym of the same date in other formats.

    Each span has a ``kind`` and zero-based, end-exclusive code point offsets into the output text. Null texts and texts
    without PII are unchanged and have no spans. Texts and values are never truncated, and empty input returns no rows.
    An existing ``pii_spans`` column is overwritten, and all other columns are preserved.
    """
    return _replace_pii(docs, secret, text_col, steps=1)


def restore(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Reverse ``pseudonymize`` using the same secret.

    Dates are restored to the same day, but leading zeros and month abbreviations may differ if the pseudonym did not
    preserve them. A card number or IBAN adjacent to other digit groups is misparsed if those also pass its checksum.
    """
    return _replace_pii(docs, secret, text_col, steps=-1)


def _replace_pii(
    docs: DataFrame, secret: bytes, text_col: str, steps: int
) -> DataFrame:
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    replace_udf = make_text_udf(
        lambda texts: [_replace_pii_in_text(text, secret, steps) for text in texts],
        _REPLACEMENT_SCHEMA,
    )
    text = column(text_col).cast("string")
    result_col = unique_column_name(docs, "found")
    # Limit serialization: only texts that may contain PII are sent to Python, and only modified texts are returned.
    prefiltered_text = F.when(
        text.rlike(PII_PREFILTER_PATTERN), text_or_empty(text_col)
    ).otherwise("")
    output_columns = {
        text_col: F.coalesce(F.col(result_col)["text"], text),
        "pii_spans": F.col(result_col)["spans"],
    }
    return (
        docs.withColumn(result_col, replace_udf(prefiltered_text))
        .withColumns(output_columns)
        .drop(result_col)
    )


def _replace_pii_in_text(
    text: str, secret: bytes, steps: int
) -> tuple[str | None, list[tuple[str, int, int]]]:
    parts, spans, prev_end, shift = [], [], 0, 0
    for pii_type, start, end in find_pii(text):

        def permute(index: int, domain_size: int, tweak: str = pii_type.name) -> int:
            return FeistelPermutation(secret, domain_size, tweak).moved(index, steps)

        pseudonym = pii_type.pseudonym(text[start:end], permute)
        parts += text[prev_end:start], pseudonym
        spans.append((pii_type.name, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]) if spans else None, spans
