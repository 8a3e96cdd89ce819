"""Column expressions over text: cleaning, keyword and phrase matching.

All of these are built-in Spark expressions (regular expressions run in the JVM inside
whole-stage code generation); none evaluates Python per row.

Java's ``\\w`` and ``\\s`` are ASCII-only, so the character classes are spelt out with
Unicode properties to follow Unicode letters, numbers and separators.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode separator (Z*).
WHITESPACE = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WS = f"[{WHITESPACE}]"
NON_WS = f"[^{WHITESPACE}]"
# The same whitespace as a set of characters, for trimming.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x20)] + ["\x85"]
    + [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")])
# Word characters: Unicode letters, numbers and the underscore.
WORD_CHARS = r"\p{L}\p{N}_"

URL_PATTERN = f"https?://{NON_WS}+"
PUNCTUATION_PATTERN = f"[^{WORD_CHARS}{WHITESPACE}]"
# URLs and punctuation in one pass. A URL starts with a letter, so deleting punctuation never
# touches its start, and deleting a URL (which runs to the next whitespace) never forms a new
# one: the result equals deleting URLs first and punctuation after.
URL_OR_PUNCTUATION_PATTERN = f"{URL_PATTERN}|{PUNCTUATION_PATTERN}"
OUTER_WS_PATTERN = f"^{WS}+|{WS}+$"

# Keywords that mark a delay complaint.
DELAY_KEYWORDS = (
    "delay", "delayed", "waiting", "postponed", "canceled", "late", "rescheduled", "held", "deferred",
)


def fill_missing(col: Column, default: str) -> Column:
    """Replace a missing value by a default."""
    return F.coalesce(col, F.lit(default))


def strip_urls(col: Column) -> Column:
    """Delete each lower-case http:// or https:// with the non-whitespace run after it."""
    return F.regexp_replace(col, URL_PATTERN, "")


def strip_punctuation(col: Column) -> Column:
    """Delete every character that is not a letter, number, underscore or whitespace."""
    return F.regexp_replace(col, PUNCTUATION_PATTERN, "")


def strip_outer_whitespace(col: Column) -> Column:
    """Remove outer Unicode whitespace."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def strip_lower(col: Column) -> Column:
    """Remove outer Unicode whitespace, then lower-case."""
    return F.lower(strip_outer_whitespace(col))


def clean_text(col: Column) -> Column:
    """Normalise a text for scoring: missing to '', drop URLs and punctuation, trim, lower-case.

    Inner whitespace is kept as it is, so 'thank - you' becomes 'thank  you'.
    """
    return strip_lower(F.regexp_replace(fill_missing(col, ""), URL_OR_PUNCTUATION_PATTERN, ""))


def _alternation(words: Iterable[str]) -> str:
    return "|".join(r"\Q" + w + r"\E" for w in words)


def keyword_pattern(keywords: Iterable[str] = DELAY_KEYWORDS, whole_words: bool = False,
                    ignore_case: bool = True, letters: str = WORD_CHARS) -> str:
    """A Java regular expression matching any keyword, optionally only as a whole word.

    A whole word has none of ``letters`` on either side.
    """
    body = f"(?:{_alternation(keywords)})"
    if whole_words:
        body = f"(?<![{letters}]){body}(?![{letters}])"
    return ("(?iu)" if ignore_case else "") + body


def mentions_any(col: Column, keywords: Iterable[str] = DELAY_KEYWORDS, whole_words: bool = False) -> Column:
    """True when the text holds any keyword, ignoring case; a missing text never matches.

    Case is compared the Unicode way (Java's ``(?iu)``). A text of ASCII characters only (as
    many bytes as characters) matches exactly when its ASCII lower case contains a lower-cased
    ASCII keyword, so such texts skip the regular expression, which is slower; texts with
    other characters (where, say, 'ſ' matches 's') take the regular expression.
    """
    keywords = list(keywords)
    # '²' and '½' are numbers but no digits, so they may touch a keyword
    regex = col.rlike(keyword_pattern(keywords, whole_words, letters=r"\p{L}\p{Nd}_"))
    if whole_words or not all(k.isascii() for k in keywords):
        return F.coalesce(regex, F.lit(False))
    lowered = F.lower(col)
    plain = F.lit(False)
    for k in keywords:
        plain = plain | lowered.contains(k.lower())
    ascii_only = F.octet_length(col) == F.length(col)
    return F.coalesce(F.when(ascii_only, plain).otherwise(regex), F.lit(False))


def contains_any(col: Column, phrases: Iterable[str], whole_words: bool = False) -> Column:
    """True when any phrase occurs in the text as a substring, or as whole words."""
    phrases = list(phrases)
    if whole_words:
        return F.coalesce(col.rlike(keyword_pattern(phrases, True, ignore_case=False)), F.lit(False))
    hit = F.lit(False)
    for p in phrases:
        hit = hit | col.contains(p)
    return F.coalesce(hit, F.lit(False))


def split_whitespace(col: Column) -> Column:
    """Split at runs of Unicode whitespace, dropping empty pieces."""
    return F.filter(F.split(col, f"{WS}+"), lambda piece: piece != "")


def split_trimmed(clean: Column) -> Column:
    """Split a text without outer whitespace at runs of whitespace; '' has no pieces."""
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, f"{WS}+"))
