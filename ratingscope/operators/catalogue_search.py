"""Batch catalogue search, with matches ranked by popularity.

Testing every request against every movie would be a cross join. Instead, searches are deduplicated
and equi-joined to short posting lists of candidate movies, and the results are joined back to the
requests:

1. A search probes the posting lists for its title text if it has any, otherwise those for its genre
   terms, otherwise those for all movies. Lists are bucketed by aligned year spans, and a search
   reads the few spans that exactly cover its year range.
2. Within a list, movies that no filter can distinguish are ranked by popularity, and a search joins
   only the rank buckets needed for its `top_n`.
3. Each search's candidates are re-ranked, after applying the genre filter for title searches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import GenreFilterMode
from ratingscope.functions.titles import UNKNOWN_YEAR_HIGH, UNKNOWN_YEAR_LOW
from ratingscope.operators.catalogue import enrich_lists_with_metadata
from ratingscope.operators.popularity import popularity_order
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.operators.skew import (
    join_top_n_responses,
    repartition_for_fan_out,
    tier,
    rank_buckets_up_to,
)
from ratingscope.operators.substrings import substring_join
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint

_FILTERS = {
    "genre_terms": "string",
    "year_from": "int",
    "year_to": "int",
    "search_text": "string",
}
_NEEDLE = ["kind", "needle"]
_LIST = [*_NEEDLE, "span", "first_year"]
_PROBES_PER_COPY = 64

# The posting lists a search probes, keyed by field (`kind`) and substring to match (`needle`).
_LISTS_TO_PROBE = """
    CASE WHEN search_text != '' THEN array(struct('title' AS kind, lower(search_text) AS needle))
    WHEN size(genre_filter.terms) = 0 AND NOT genre_filter.no_genre
        THEN array(struct('all' AS kind, '' AS needle))
    ELSE concat(
        transform(genre_filter.terms, term -> struct('genre' AS kind, term AS needle)),
        if(genre_filter.no_genre, array(struct('no genre' AS kind, '' AS needle)), array()))
    END
"""

# A posting list covers `span` years, starting at a multiple of `span`. Span 0 holds all movies,
# including those with no release year.
_SPANS = "array(1, 6, 36, 216, 1296)"
_ANY_YEAR = "array(struct(0 AS span, 0 AS first_year))"
_SPANS_OF_MOVIE = f"""
    concat({_ANY_YEAR}, transform({_SPANS}, span ->
        struct(span AS span, release_year - release_year % span AS first_year)))
"""
# The spans that fit within the year range [`low`, `stop`) but whose parent span does not.
_SPANS_OF_SEARCH = f"""
    CASE WHEN low = {UNKNOWN_YEAR_LOW} AND stop > {UNKNOWN_YEAR_HIGH} THEN {_ANY_YEAR}
    ELSE flatten(transform({_SPANS}, span -> transform(
        filter(
            array_union(
                sequence(low - low % span, low + 6 * span, span),
                sequence(stop - stop % span - 6 * span, stop, span)),
            start -> start >= low AND start + span <= stop AND (span = array_max({_SPANS})
                OR start - start % (6 * span) NOT BETWEEN low AND stop - 6 * span)),
        start -> struct(span AS span, start AS first_year))))
    END
"""


def search_catalogue(
    requests: DataFrame, key: str, movies: DataFrame, rule: GenreFilterMode
) -> DataFrame:
    """Return the `top_n` matches for each request, with its `key`, a `rank` and all movie columns.

    `requests` has `top_n` and any of `genre_terms`, `year_from`, `year_to` and `search_text`.
    `movies` has one row per `movie_id` with `title`, `genres`, `release_year` and `pop_score`.
    """
    provided_filters = [name for name in _FILTERS if name in requests.columns]
    null_defaults = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _FILTERS.items()
        if name not in provided_filters
    )
    search_id_expr = (
        f"unhex(sha2(to_json(struct({', '.join(_FILTERS)})), 256)) AS search_id"
    )
    normalized = requests.filter("top_n > 0").selectExpr(
        key, "top_n", *provided_filters, *null_defaults
    )
    keyed_requests = normalized.selectExpr("*", search_id_expr)

    searches = keyed_requests.groupBy("search_id", *_FILTERS).agg(
        F.max("top_n").alias("top_n")
    )
    probes, catalogue = run_concurrently(
        requests.sparkSession,
        lambda: checkpoint(_probes(searches, rule)),
        lambda: checkpoint(repartition_for_fan_out(movies, "movie_id")),
    )
    list_stats = probes.groupBy(*_LIST).agg(
        F.max("top_n").alias("longest"),
        F.ceil(F.count("*") / _PROBES_PER_COPY).alias("copies"),
    )
    ranked = _rank_matches(
        _join_probes_to_lists(
            probes,
            list_stats,
            _prune_list_entries(list_stats, catalogue, rule, provided_filters),
        ),
        rule,
    )

    request_limits = keyed_requests.select(key, "search_id", "top_n")
    responses = join_top_n_responses(
        request_limits, key, ranked.dropna(subset="movie_id"), "search_id"
    )
    results = responses.select(key, "rank", "movie_id")
    metadata_columns = catalogue.drop("movie_id").columns
    return enrich_lists_with_metadata(results, catalogue, metadata_columns).select(
        key, "rank", *movies.columns
    )


def _probes(searches: DataFrame, rule: GenreFilterMode) -> DataFrame:
    """Explode each search into one row per posting list it needs to probe."""
    min_year = UNKNOWN_YEAR_LOW
    max_year = UNKNOWN_YEAR_HIGH
    bounded = searches.withColumn("genre_filter", rule.parse("genre_terms")).selectExpr(
        "*",
        f"least(greatest(year_from, {min_year}), {max_year + 1}) AS low",
        f"greatest(least(year_to, {max_year}) + 1, {min_year}) AS stop",
    )
    search_spans = bounded.selectExpr("*", f"inline({_SPANS_OF_SEARCH})")
    probe_columns = ("search_id", "top_n", "genre_filter", "span", "first_year")
    return search_spans.selectExpr(*probe_columns, f"inline({_LISTS_TO_PROBE})")


def _prune_list_entries(
    list_stats: DataFrame,
    movies: DataFrame,
    rule: GenreFilterMode,
    provided_filters: list[str],
) -> DataFrame:
    """Build the probed posting lists, keeping only entries that some search could return.

    Title list entries keep their genres for later filtering. Entries with the same genres pass or
    fail a filter together, so each such group is truncated to the list's largest `top_n`.
    """
    text_exprs = {"all": "''", "no genre": "if(no_genre, '', NULL)", "genre": "genres"}
    if "search_text" in provided_filters:
        text_exprs["title"] = "lower(title)"
    map_args = ", ".join(f"'{kind}', {expr}" for kind, expr in text_exprs.items())
    searchable = movies.withColumn(
        "no_genre", rule.lacks_genre(F.col("genres"))
    ).selectExpr("*", f"explode(map({map_args})) AS (kind, text)")
    search_terms = list_stats.select(*_NEEDLE).distinct()
    matches = substring_join(searchable, "text", search_terms, "needle", ["kind"])
    spans = (
        _SPANS_OF_MOVIE
        if "year_from" in provided_filters or "year_to" in provided_filters
        else _ANY_YEAR
    )
    genres = "if(kind = 'title', genres, NULL) AS genres"
    entries = matches.selectExpr(
        *_NEEDLE, "movie_id", "pop_score", genres, f"inline({spans})"
    )
    probed = entries.join(list_stats, _LIST)
    return top_n_per_group(
        probed, [*_LIST, "genres"], popularity_order(), F.col("longest"), "place"
    )


def _join_probes_to_lists(
    probes: DataFrame, list_stats: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join probes to their list's rank buckets up to `top_n`, salting hot lists to reduce skew."""
    salt = F.pmod(F.xxhash64("search_id"), "copies").alias("copy")
    rank_bucket = F.explode(rank_buckets_up_to("top_n")).alias("tier")
    salted = probes.join(list_stats, _LIST).select(*probes.columns, salt, rank_bucket)
    bucketed = entries.withColumn("tier", tier("place"))
    replicated = bucketed.selectExpr("*", "explode(sequence(0L, copies - 1)) AS copy")
    join_keys = [*_LIST, "tier", "copy"]
    return repartition_for_fan_out(salted, *join_keys).join(
        repartition_for_fan_out(replicated, *join_keys), join_keys
    )


def _rank_matches(candidates: DataFrame, rule: GenreFilterMode) -> DataFrame:
    is_genre_match = F.expr("kind != 'title'") | rule.passes(
        F.col("genres"), F.col("genre_filter")
    )
    matches = candidates.filter(F.expr("place <= top_n") & is_genre_match)
    # Deduplicate movies matched by several terms: their rows share a dense rank, so keep the first.
    window = Window.partitionBy("search_id").orderBy(*popularity_order())
    ranked = matches.withColumns(
        {
            "rank": F.dense_rank().over(window),
            "previous": F.lag("movie_id").over(window),
        }
    )
    deduplicated = ranked.filter("rank <= top_n AND previous IS DISTINCT FROM movie_id")
    return deduplicated.select("search_id", "rank", "movie_id")
