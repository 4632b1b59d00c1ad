"""Decoding and normalising text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    transform,
    translate,
    trim,
    upper,
    url_decode,
    when,
)

_END_MARK = "\u0003"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with one U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def percent_decode(text: Column) -> Column:
    """Decode one level of percent-encoding, keeping ``+`` and any ``%`` without two hex digits."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    escaped = replace(escaped, lit("+"), lit("%2B"))
    # The JVM replaces an encoded surrogate with one U+FFFD, but Unicode recommends one per byte.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(escaped)


def upper_code(code: Column) -> Column:
    """Convert a short code to uppercase.

    ASCII codes bypass ``upper``, whose first call in a JVM takes seconds to build Unicode tables.
    """
    is_ascii = octet_length(code) == length(code)
    return when(is_ascii, translate(code, ascii_lowercase, ascii_uppercase)).otherwise(
        upper(code)
    )


def currency_code(reported: Column) -> Column:
    """Return the first three characters in uppercase, or null for an empty value."""
    return nullif(upper_code(substring(reported, 1, 3)), lit(""))


def folded(text: Column | str) -> Column:
    """Lower case without leading and trailing spaces, for forgiving comparisons."""
    return lower(trim(text))


def escape_regex(text: Column) -> Column:
    """Escape ``text`` so that it matches literally in a regex."""
    return regexp_replace(text, r"(\p{Punct})", r"\\$1")


def first_match(text: Column, pattern: Column | str) -> Column:
    """Return group 1 of the first match, or an empty string. The pattern may vary by row."""
    return call_function("regexp_extract", text, lit(pattern), lit(1))


def html_to_text(html: Column) -> Column:
    """Convert HTML to searchable plain text.

    Replaces script and style blocks with a space and other tags with a newline, unescapes
    ``&amp;``, and collapses runs of spaces and tabs to one space.
    """
    text = concat(html, lit(_END_MARK))
    for tag in ("script", "style"):
        text = _replace_closed_markup(
            text, f"(?iu:{tag})", f"[^>]*+>.*?</(?iu:{tag})>", " "
        )
    text = _replace_closed_markup(text, "(?!>)", "[^>]++>", "\n")
    text = regexp_replace(text, rf"{_END_MARK}[ \n]*+\z", "")
    text = replace(text, lit("&amp;"), lit("&"))
    return regexp_replace(text, r"[ \t]++", " ")


def extract_tag_names(html: Column) -> Column:
    """Return the sorted, distinct, lowercased names that follow a ``<`` anywhere in a page."""
    names = array_distinct(regexp_extract_all(html, lit("<([A-Za-z][A-Za-z0-9]*+)")))
    lowered = transform(
        names, lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    return sort_array(array_distinct(lowered))


def _replace_closed_markup(
    text: Column, prefix: str, suffix: str, replacement: str
) -> Column:
    """Replace each match of ``<`` + ``prefix`` + ``suffix`` with ``replacement`` in linear time.

    After an unclosed tag, the regex engine would rescan to the end of the page from every later
    opening tag. A second alternative avoids this by copying the remaining text in one match. The
    replacement appended to that match follows the end sentinel and is stripped along with it.
    """
    pattern = f"(?s)<{prefix}(?:{suffix}|(?<=(<{prefix}))(.*))"
    return regexp_replace(text, pattern, f"$1$2{replacement}")
