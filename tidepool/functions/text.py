"""Column helpers for post text: tokens and tracked-keyword matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword is bounded on each side by the edge of the text or by a character
# that is not a letter, not a digit and not an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def tokens(text: Column) -> Column:
    """Split on U+0020 only, keeping empty parts: ``' a  b'`` -> ``['', 'a', '', 'b']``."""
    return F.split(text, " ", -1)


def keyword_pattern(terms: Iterable[str]) -> str:
    """A Java regex matching any term literally (lower-cased) as a whole word."""
    parts = []
    for term in terms:
        lowered = term.lower()
        # \Q...\E quotes the term; a literal \E inside it is split out and re-quoted.
        quoted = "\\Q" + lowered.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        parts.append(quoted)
    if not parts:
        return r"(?!)"
    return f"(?<!{WORD_CHAR})(?:{'|'.join(parts)})(?!{WORD_CHAR})"


def term_keys(text: Column) -> Column:
    """The distinct words of a lower-cased text (runs of word characters) and its distinct other characters.

    A whole-word occurrence of a term puts all keys of the term among those of the text.
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+|[^\\p{{L}}\\p{{N}}_]"), F.lit(0)))


def mentions_any(text: Column, terms: Iterable[str]) -> Column:
    """True when the lower-cased text holds one of the terms as a whole word."""
    return F.coalesce(F.lower(text).rlike(keyword_pattern(list(terms))), F.lit(False))
