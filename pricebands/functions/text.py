"""Text predicates and normalisation for listing descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic letters and the Persian letters they stand for: kaf -> keheh, yeh and alef maksura -> yeh.
ARABIC_LETTERS = "كيى"
PERSIAN_LETTERS = "کیی"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_term(c, term: str) -> Column:
    """Whether the text contains ``term`` as a substring, ignoring case.

    Terms without cased letters (such as Persian ones) are searched as they are, which avoids
    lower-casing long texts; others compare lower-cased text.
    """
    text = _col(c)
    if term.lower() == term.upper():
        return text.contains(term)
    return F.lower(text).contains(term.lower())


def contains_any(c, terms: Sequence[str]) -> Column:
    """Whether the text contains any of ``terms``; NULL text gives NULL."""
    preds = [contains_term(c, t) for t in terms]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def first_term(c, terms: Sequence[str]) -> Column:
    """The first of ``terms``, in the given order, that the text contains; NULL if none."""
    return F.coalesce(*[F.when(contains_term(c, t), F.lit(t)) for t in terms])


def normalize_letters(c) -> Column:
    """Unify Arabic kaf, yeh and alef maksura to their Persian forms."""
    return F.translate(_col(c), ARABIC_LETTERS, PERSIAN_LETTERS)


def distinct_words(c) -> Column:
    """The words of a text, unbroken runs of letters in lower case, each once."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), F.lit(0)), F.lower))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squeeze_whitespace(c) -> Column:
    """Strip the text and make every inner run of white space one space."""
    return strip_whitespace(F.regexp_replace(_col(c), r"\s+", " "))


def name_key(c) -> Column:
    """A name as it is compared: single-spaced and in lower case."""
    return F.lower(squeeze_whitespace(c))


def compact_text(c) -> Column:
    """The text in lower case without any white space; NULL when nothing is left."""
    text = F.lower(F.regexp_replace(_col(c), r"(?U)\s+", ""))
    return F.when(text != "", text)


def lower_latin(c) -> Column:
    """Lower-case the Latin letters A-Z only, leaving every other character alone."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalize_text(c) -> Column:
    """Search form of a description: Persian letters unified, Latin lower case, single-spaced."""
    return squeeze_whitespace(lower_latin(normalize_letters(c)))
