"""Column expressions for building poster image URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes supported by the image host.
POSTER_SIZES = ("w185", "w342", "w500", "original")
DEFAULT_POSTER_SIZE = "w342"
DEFAULT_IMAGE_HOST = "https://images.example/t/p/"


def poster_path(poster: Column) -> Column:
    """Extract `/path` from a stored path or a `/t/p/<size>/path` URL; otherwise return null."""
    url_path = F.regexp_extract(poster, r"(?s)\Ahttp(?>.*?/t/p/)[^/]*(/.+)", 1)
    return F.when(poster.startswith("/"), poster).when(url_path != "", url_path)


def poster_url(path: Column, size: Column, host: str = DEFAULT_IMAGE_HOST) -> Column:
    """Build the poster URL, falling back to the default size if `size` is unsupported."""
    resolved_size = F.when(size.isin(*POSTER_SIZES), size).otherwise(
        DEFAULT_POSTER_SIZE
    )
    return F.concat(F.lit(host), resolved_size, path)
