"""Movie catalogue features. Titles are formatted as `Name (YYYY)` and genres as `A|B|C`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference year for movie age, regardless of when the movie was rated.
BASE_YEAR = 2020
YEAR_SUFFIX_LENGTH = len(" (YYYY)")
GENRE_SEPARATOR = r"\|"


def release_year(title: Column) -> Column:
    """Parse the year from the four characters before the last one; null unless all are digits."""
    digits = F.substring(title, -5, 4)
    return F.when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def clean_title(title: Column) -> Column:
    """Strip the year suffix from the title. Truncates by position, so it is not idempotent."""
    return F.left(title, F.length(title) - YEAR_SUFFIX_LENGTH)


def movie_age(year: Column, base_year: int = BASE_YEAR) -> Column:
    """Return the years between release and `base_year`; negative for later releases."""
    return base_year - year


def split_genres(genres: Column) -> Column:
    """Split the genre string into an array, keeping empty and duplicate entries."""
    return F.split(genres, GENRE_SEPARATOR)


def distinct_genres(genres: Column) -> Column:
    """Return a movie's distinct, non-empty genres."""
    return F.array_remove(F.array_distinct(split_genres(genres)), "")
