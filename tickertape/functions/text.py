"""Column expressions for preparing article text.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no row ever goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter, any Unicode digit, or underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
NOT_WORD_CLASS = r"[^\p{L}\p{N}_]"

# Unicode white space (tabs, line breaks, no-break space, ...) plus the
# information separators U+001C to U+001F, which Python's str.split and re's
# \s also treat as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Typographic characters folded to their ASCII forms before matching:
# right and left single quotes, right and left double quotes, en and em dash.
CURLY_AND_DASHES = "’‘”“–—"
ASCII_FOLDS = "''\"\"--"


def nfc(col: Column) -> Column:
    """Unicode NFC composition, evaluated in the JVM by ICU (bundled with Spark).

    NULL becomes ''. ICU's `Normalizer.compose(text, false)` is the canonical
    composition (NFC).
    """
    return F.call_function(
        "reflect",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.coalesce(col, F.lit("")),
        F.lit(False),
    )


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only strips spaces)."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def joined_text(*cols: Column) -> Column:
    """Join text columns with single spaces, reading NULL as ''."""
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])


def normalize_text(col: Column) -> Column:
    """Text normalised for ticker matching.

    In order: NULL as '', NFC, curly quotes and en/em dashes folded to ASCII,
    full Unicode lower case, every white-space run collapsed to one space, ends
    trimmed. The result is idempotent and identical for NFC and NFD input.
    """
    folded = F.translate(nfc(col), CURLY_AND_DASHES, ASCII_FOLDS)
    return F.trim(F.regexp_replace(F.lower(folded), WHITESPACE_RUN, " "))


def search_text(title: Column, summary: Column, body: Column | None = None) -> Column:
    """The text searched for tickers: title, summary and (optionally) body."""
    parts = [title, summary] + ([body] if body is not None else [])
    return joined_text(*parts)


def scoring_text(title: Column, summary: Column) -> Column:
    """The text scored for sentiment: title and summary joined, ends trimmed."""
    return strip_whitespace(joined_text(title, summary))


def title_preview(title: Column, n: int) -> Column:
    """The first n characters (code points) of a title, NULL as ''."""
    return F.substring(F.coalesce(title, F.lit("")), 1, n)


def has_word_char(col: Column) -> Column:
    """True when the value holds a letter, digit or underscore."""
    return F.coalesce(col.rlike(WORD_CLASS), F.lit(False))


def has_letter_or_digit(col: Column) -> Column:
    """True when the value holds a letter or a digit."""
    return F.coalesce(col.rlike(r"[\p{L}\p{N}]"), F.lit(False))
