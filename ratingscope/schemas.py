"""Schema definitions for the input tables and serving artifacts."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "ratings": _schema(user_id=LONG, movie_id=LONG, rating=DOUBLE, rated_at=LONG),
    "movie_tags": _schema(user_id=LONG, movie_id=LONG, tag_text=TEXT, tagged_at=LONG),
    "movies": _schema(movie_id=LONG, title=TEXT, genres=TEXT),
    "movie_links": _schema(movie_id=LONG, imdb_id=TEXT, tmdb_id=TEXT),
    "csv_lines": _schema(
        delivery_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "feedback": _schema(
        log_date=DATE, ts=TIMESTAMP, user_id=TEXT, movie_id=TEXT, action_name=TEXT
    ),
    "feedback_lines": _schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "feedback_posts": _schema(received_at=TIMESTAMP, body_text=TEXT),
    "api_requests": _schema(
        request_id=LONG,
        route=TEXT,
        user_id=TEXT,
        movie_id=TEXT,
        top_n=INT,
        genre_terms=TEXT,
        year_from=INT,
        year_to=INT,
        search_text=TEXT,
        movie_ids=TEXT,
        poster_size=TEXT,
    ),
    "posters": _schema(movie_id=TEXT, poster=TEXT),
    "user_vectors": _schema(user_id=LONG, features=VECTOR),
    "movie_vectors": _schema(movie_id=LONG, features=VECTOR),
}

_METADATA_TYPES = {"title": TEXT, "genres": TEXT, "release_year": INT}
METADATA_COLUMNS = tuple(_METADATA_TYPES)

ARTIFACT_SCHEMAS = {
    "movies_meta": _schema(movie_id=LONG, **_METADATA_TYPES),
    "popularity": _schema(movie_id=LONG, pop_score=LONG, **_METADATA_TYPES),
    "item_factors": _schema(movie_id=LONG, features=VECTOR),
    "user_topn": _schema(
        user_id=LONG, rank=INT, movie_id=LONG, score=DOUBLE, **_METADATA_TYPES
    ),
}
