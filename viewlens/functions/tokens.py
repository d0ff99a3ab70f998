"""Genre and title token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genres that mark a suspicious airing, compared exactly after trimming.
LISTED_GENRES = ("Collectibles", "Art", "Snowmobile", "Public affairs", "Animated", "Music")

# Title words that mark a suspicious airing when two different ones appear in the lower-cased title.
LISTED_WORDS = ("better", "girls", "the", "call")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genre: Column | str, clean: bool = False) -> Column:
    """Splits a comma-separated genre list.

    Raw tokens keep their spaces and empty pieces (``' Music'`` and ``''`` are tokens). ``clean`` trims spaces
    and drops empty tokens. NULL genre gives NULL, which explodes to no rows.
    """
    parts = F.split(_col(genre), ",")
    if clean:
        parts = F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return parts


def has_any(tokens: Column, values: tuple[str, ...]) -> Column:
    """True when some token equals one of ``values``; NULL tokens give false."""
    return F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(v) for v in values])), F.lit(False))


def title_words(title: Column | str) -> Column:
    """The lower-cased title split on single spaces; punctuation stays attached."""
    return F.split(F.lower(_col(title)), " ")


def distinct_matches(tokens: Column, values: tuple[str, ...]) -> Column:
    """How many different ``values`` occur among ``tokens``; NULL tokens give 0."""
    found = F.array_intersect(tokens, F.array(*[F.lit(v) for v in values]))
    return F.coalesce(F.size(found), F.lit(0))
