"""Column expressions for star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW, MEDIUM, HIGH = RATING_CLASSES = (0, 1, 2)


def is_number(rating: Column) -> Column:
    """Check whether `rating` is neither null nor NaN."""
    return rating.isNotNull() & ~F.isnan(rating)


def is_on_rating_scale(rating: Column) -> Column:
    """Check whether `rating` is between 0.5 and 5 in half-star increments."""
    return rating.between(0.5, 5.0) & (rating % 0.5 == 0)


def rating_class(
    stars: Column, medium_above: float = 3.0, high_above: float = 4.0
) -> Column:
    """Classify a rating as low (0), medium (1) or high (2); both thresholds are exclusive."""
    return (
        F.when(stars > high_above, HIGH)
        .when(stars > medium_above, MEDIUM)
        .otherwise(LOW)
    )
