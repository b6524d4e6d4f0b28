"""Column expressions for pipe-delimited genres and user-supplied genre filters."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingscope.functions.text import is_blank, split_trimmed

# The catalogue's placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"

# Lowercase filter terms that select movies without genres.
NO_GENRE_TERMS = (
    "none",
    "_none_",
    "no genre listed",
    "genres not listed",
    "(genres not listed)",
    "(no genres listed)",
)


def genre_list(genres: Column | str) -> Column:
    """Split `genres` on pipes without trimming, keeping empty values and duplicates."""
    return F.split(genres, r"\|")


class GenreFilterMode(Enum):
    """Matching mode for a comma-separated genre filter.

    In both modes a movie matches if its genres string contains any term (case-sensitive), and
    an empty filter matches all movies. The modes differ in how they handle `NO_GENRE_TERMS`.
    """

    LISTS = "lists"
    """No-genre terms act as regular terms and also match null or blank genres."""

    CATALOGUE = "catalogue"
    """No-genre terms match only null or blank genres and the placeholder (case-insensitive)."""

    def parse(self, genre_terms: Column | str) -> Column:
        """Parse the filter into a struct of sorted distinct `terms` and a `no_genre` flag."""
        terms = F.sort_array(F.array_distinct(split_trimmed(genre_terms)))
        no_genre = F.exists(terms, _is_no_genre_term)
        if self is GenreFilterMode.CATALOGUE:
            terms = F.filter(terms, lambda term: ~_is_no_genre_term(term))
        return F.struct(terms.alias("terms"), no_genre.alias("no_genre"))

    def lacks_genre(self, genres: Column) -> Column:
        """Check whether `genres` counts as missing in this mode."""
        if self is GenreFilterMode.CATALOGUE:
            return is_blank(genres) | F.lower(genres).contains(NO_GENRES)
        return is_blank(genres)

    def passes(self, genres: Column, parsed: Column, whole: bool = False) -> Column:
        """Check whether `genres` matches a filter from `parse`; `whole` requires an exact genre."""
        if whole:
            has_term = F.arrays_overlap(parsed["terms"], split_trimmed(genres, "[|,]"))
        else:
            has_term = genres.isNotNull() & F.exists(
                parsed["terms"], lambda t: genres.contains(t)
            )
        return (
            is_empty_filter(parsed)
            | has_term
            | (parsed["no_genre"] & self.lacks_genre(genres))
        )


def is_empty_filter(parsed: Column) -> Column:
    """Check whether a parsed genre filter has no conditions."""
    return (F.size(parsed["terms"]) == 0) & ~parsed["no_genre"]


def _is_no_genre_term(term: Column) -> Column:
    return F.lower(term).isin(*NO_GENRE_TERMS)
