"""Factor vector arithmetic, evaluated in double precision and in element order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLLED_LENGTH = 64


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Return the dot product of two array columns, or null if either is null.

    For a small, known `length` the sum is unrolled so Spark can use code generation instead of
    interpreting a lambda for every element.
    """
    if length and length <= _MAX_UNROLLED_LENGTH:
        terms = (
            f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(length)
        )
        return F.expr(" + ".join(["0D", *terms]))
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: str) -> Column:
    """Return the L2 norm of an array column."""
    return F.sqrt(dot(vector, vector))


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two array columns, or 0 if either is a zero vector."""
    norm_product = norm(left) * norm(right)
    return F.when(norm_product == 0, 0.0).otherwise(dot(left, right) / norm_product)
