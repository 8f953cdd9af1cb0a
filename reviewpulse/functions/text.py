"""Cleaning and tokenizing review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Cleaned text keeps letters, numbers and these five punctuation characters.
PUNCTUATION = "_.,!?"

# Lowercasing expands one code point to at most two, and no other step increases the length.
MAX_CLEANING_GROWTH = 2

# The accented letters of western European languages, and their base letters.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"

_DISALLOWED_CHARS_PATTERN = rf"[^\p{{L}}\p{{N}}{PUNCTUATION}]+"
_TOKEN_PATTERN = f"[^ {PUNCTUATION}](?:[^ ]*[^ {PUNCTUATION}])?"


def clean_text(text: Column | str) -> Column:
    """Lowercase, trim, and replace each run of disallowed characters with one space.

    Null becomes the empty string. Trimming happens before replacement, so a text that starts
    or ends with a symbol keeps a leading or trailing space.
    """
    stripped = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))
    return F.regexp_replace(stripped, _DISALLOWED_CHARS_PATTERN, " ")


def tokens(text: Column | str) -> Column:
    """Split cleaned text on spaces, stripping leading and trailing punctuation from each token."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def word_pairs(words: Column) -> Column:
    """Return bigrams: each pair of adjacent words, joined by a space."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, remove whitespace and strip accents from Latin letters."""
    stripped = F.regexp_replace(F.lower(name), r"[\s\p{Z}\u0300-\u036f]+", "")
    return F.translate(stripped, _ACCENTED, _UNACCENTED)


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))
