"""Precomputed home pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.catalogue import enrich_lists_with_metadata
from ratingscope.operators.factor_model import FactorModel
from ratingscope.operators.feedback import watchlists
from ratingscope.operators.popularity import get_most_popular
from ratingscope.operators.ranking import (
    explode_ranked,
    add_row_numbers,
    collect_ranked_list,
)
from ratingscope.operators.recommending import recommend
from ratingscope.operators.serving import filter_by_requested_ids, poster_paths
from ratingscope.operators.skew import repartition_for_fan_out
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint

SHELF_LENGTH = 50

_CARD_COLUMNS = ("movie_id", "title", "poster_path")


def home_page_shelves(
    events: DataFrame,
    popularity: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    posters: DataFrame,
    n: int = SHELF_LENGTH,
) -> DataFrame:
    """Build three shelves of movies, with titles and posters, for each user in `events`.

    `popular` is the same for all users; `for_you` is empty for users without a factor vector;
    `my_list` contains the user's full watchlist, oldest first.
    """

    def add_card_metadata(df: DataFrame) -> DataFrame:
        with_titles = enrich_lists_with_metadata(df, movies, ["title"])
        with_string_ids = with_titles.withColumn(
            "movie_id", F.col("movie_id").cast("string")
        )
        return enrich_lists_with_metadata(
            with_string_ids, poster_paths(posters), ["poster_path"]
        )

    def format_shelf(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "string(user_id) AS user_id", f"'{name}' AS shelf", "rank", *_CARD_COLUMNS
        )

    def build_browsing_shelves() -> DataFrame:
        users = checkpoint(
            repartition_for_fan_out(
                events.select("user_id").dropna().distinct(), "user_id"
            )
        )
        top_movies = add_card_metadata(
            get_most_popular(popularity.select("movie_id", "pop_score"), n)
        )
        user_cards = users.withColumn(
            "cards", top_movies.agg(collect_ranked_list(*_CARD_COLUMNS)).scalar()
        )
        recs = recommend(
            filter_by_requested_ids(model.users, "user_id", users), model.movies, n
        )
        popular_shelf = format_shelf(
            "popular", explode_ranked(user_cards, "cards", "user_id")
        )
        return popular_shelf.union(format_shelf("for_you", add_card_metadata(recs)))

    def build_watchlist_shelf() -> DataFrame:
        ranked = add_row_numbers(
            watchlists(events), ["listed_at", "movie_id"], ["user_id"]
        )
        return format_shelf("my_list", add_card_metadata(ranked))

    browsing, watchlist = run_concurrently(
        events.sparkSession, build_browsing_shelves, build_watchlist_shelf
    )
    return browsing.union(watchlist)
