"""Regex matching, case folding and tokenization for Turkish review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Java's \s excludes the no-break space that sites use in dates.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of ``pattern`` if it matches the entire text, otherwise null."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A{pattern}\z"), 1), 0)


def fold_case(text: Column) -> Column:
    """Lowercase the text, normalizing the Turkish dotted and dotless i to ASCII ``i``."""
    ascii_i = F.lit("i")
    return F.replace(F.lower(F.replace(text, F.lit("İ"), ascii_i)), F.lit("ı"), ascii_i)


def words(text: Column) -> Column:
    """Split the case-folded text into alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"[0-9\p{L}]+"), 0)


def word_set(text: Column) -> Column:
    """Return the distinct words, sorted and space-separated, to normalize case, word order and punctuation."""
    return F.array_join(F.sort_array(F.array_distinct(words(text))), " ")


def bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens in an array, joined by a space."""
    num_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda left, right: F.concat_ws(" ", left, right),
    )


def digest(*texts: Column) -> Column:
    """Return a SHA-256 hash of several string columns, so that 32 bytes can be shuffled instead of the full text.

    Each value is length-prefixed, so nulls, empty strings and different field boundaries all hash differently.
    """
    parts = [
        part
        for text in texts
        for part in (F.coalesce(F.octet_length(text), F.lit(-1)), text)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; return null if any column is null."""
    return F.concat(*map(F.lit, parts))
