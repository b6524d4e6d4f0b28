"""The command line: one sub-command for each job, and `query` for the ready-made queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.jobs import exploration, feedback, ingest, serving, training, tuning
from ratingscope.jobs.lookups import LOOKUP_ROUTES
from ratingscope.operators.cleaning import NoRatingsError
from ratingscope.operators.factor_model import FactorSettings
from ratingscope.operators.trending import TrendSettings
from ratingscope.plans.registry import discover_queries
from ratingscope.reporting import log
from ratingscope.schemas import INT, TABLE_SCHEMAS
from ratingscope.session import start_session
from ratingscope.sources.artifacts import (
    inspect_artifacts,
    load_artifacts,
    read_artifact,
)
from ratingscope.sources.tables import (
    BATCH_BYTES,
    SchemaError,
    stream_table,
    write_table,
)
from ratingscope.streaming import feedback as feedback_streams
from ratingscope.streaming.popularity import maintain_popularity
from ratingscope.streaming.trending import StreamingTrendingChart

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_REQUEST_PARAMETERS = [
    f for f in TABLE_SCHEMAS["api_requests"] if f.name not in ("request_id", "route")
]
_PATHS = {
    "data": "data folder",
    "source": "folder to read",
    "target": "folder to write",
    "ratings": "ratings, as Parquet or CSV",
    "artifacts": "folder of the serving artifacts",
    "output": "folder to write",
    "log": "folder of the feedback log",
    "checkpoint": "folder in which the stream records its progress",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the start of its result. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(args.master)
    try:
        result = args.run(spark, args)
    except (NoRatingsError, SchemaError, FileNotFoundError) as problem:
        log.error("%s", problem)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=60)
    return 0


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a data folder."""
    query = discover_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} does not take --as-of")
    result = query(spark, args.data, **({"as_of": args.as_of} if args.as_of else {}))
    return write_table(result, args.output) if args.output else result


def _convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn a folder of the four CSV files into a data folder of Parquet tables."""
    return ingest.convert_dataset(spark, args.source, args.target)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land numbered CSV deliveries as partitioned tables."""
    return ingest.ingest_deliveries(spark, args.source, args.target)


def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Train the rating model and report its error on held-out ratings."""
    trained = training.train(spark, args.ratings, _settings(FactorSettings, args))
    trained.test_errors()
    if args.save_to:
        training.save_model(trained.model, args.save_to)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the rating model and publish the four serving artifacts."""
    settings = _settings(FactorSettings, args)
    training.export_artifacts(
        spark, args.ratings, args.movies, args.artifacts, settings, args.top_n
    )
    return inspect_artifacts(spark, args.artifacts)


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the rating model and recommend movies to some users or to all."""
    paths = (args.ratings, args.movies, args.output)
    settings = _settings(FactorSettings, args)
    lists = training.recommend_to_users(spark, *paths, args.ids, settings, args.top_n)
    return lists.orderBy("user_id", "rank")


def _similar(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the rating model and list the neighbours of some movies or of all."""
    paths = (args.ratings, args.movies, args.output)
    settings = _settings(FactorSettings, args)
    lists = training.find_similar_movies(spark, *paths, args.ids, settings, args.top_n)
    return lists.orderBy("query_movie_id", "rank")


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune the rating model and publish the artifacts that are still missing."""
    return tuning.tune_and_publish(spark, args.data, args.artifacts)


def _verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report which serving artifacts exist and how many rows they have."""
    return inspect_artifacts(spark, args.artifacts)


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer all waiting requests from the published artifacts."""
    return serving.serve_requests(spark, args.data, args.artifacts, args.output)


def _ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a single request from the published artifacts."""
    parameters = {
        field.name: getattr(args, field.name) for field in _REQUEST_PARAMETERS
    }
    return serving.serve_single_request(spark, args.artifacts, args.route, **parameters)


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute all statistics, clusters, forests and genre rules."""
    return exploration.run_exploration(spark, args.data, args.output)


def _record(spark: SparkSession, args: Arguments) -> None:
    """Validate posted feedback and append it to the daily log."""
    feedback.ingest_feedback_posts(
        Dataset(spark, args.data).table("feedback_posts"), args.log
    )


def _trending(spark: SparkSession, args: Arguments) -> DataFrame:
    """Draw up the trending chart from the feedback log and the published artifacts."""
    stored = load_artifacts(spark, args.artifacts)
    as_of = args.as_of or datetime.now(UTC)
    settings = _settings(TrendSettings, args)
    chart = feedback.build_trending_chart_from_log(
        args.log, stored.popularity, stored.movies_meta, as_of, settings, args.user_id
    )
    return (write_table(chart, args.output) if args.output else chart).orderBy("rank")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow a table of the data folder and keep a log, table or chart up to date."""
    data = Dataset(spark, args.data)
    progress = (args.checkpoint, args.every)
    source = {"log": "feedback_posts", "popularity": "ratings"}.get(
        args.kind, "feedback"
    )
    rows = stream_table(
        spark, args.data, source, {"maxBytesPerTrigger": args.batch_bytes}
    )
    match args.kind:
        case "log":
            query = feedback_streams.ingest_posts(rows, args.output, *progress)
        case "watchlists":
            query = feedback_streams.maintain_watchlists(rows, args.output, *progress)
        case "histories":
            query = feedback_streams.maintain_histories(rows, args.output, *progress)
        case "popularity":
            query = maintain_popularity(
                rows, data.meta, args.output, *progress, args.artifacts
            )
        case "trending":
            settings = _settings(TrendSettings, args)
            published = partial(read_artifact, spark, args.artifacts, "popularity")
            popularity = published if args.artifacts else data.popularity
            chart = StreamingTrendingChart(
                args.output, popularity, data.movies, args.as_of, settings
            )
            query = chart.follow(rows, *progress)
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingscope")
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, help=_PATHS[path])
        return added

    query = command(_query, "data")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    command(_convert, "source", "target")
    command(_ingest, "source", "target")
    evaluate = command(_evaluate, "ratings")
    export = command(_export, "ratings", "artifacts")
    recommend = command(_recommend, "ratings", "output")
    similar = command(_similar, "ratings", "output")
    command(_tune, "data", "artifacts")
    command(_verify, "artifacts")
    command(_serve, "data", "artifacts", "output")
    ask = command(_ask, "artifacts")
    command(_explore, "data", "output")
    command(_record, "data", "log")
    trending = command(_trending, "log", "artifacts")
    stream = command(_stream, "data", "output", "checkpoint")

    evaluate.add_argument(
        "--save-to", help="data folder whose vectors the model replaces"
    )
    trending.add_argument("--user-id", help="count only this user's feedback")
    ask.add_argument("route", choices=serving.ROUTES + LOOKUP_ROUTES)
    for field in _REQUEST_PARAMETERS:
        ask.add_argument(
            _to_option_flag(field.name), type=int if field.dataType == INT else str
        )
    for trainer in (evaluate, export, recommend, similar):
        _add_settings_arguments(trainer, FactorSettings)
    for lister, length in (
        (export, training.STORED_LIST_LENGTH),
        (recommend, 10),
        (similar, 10),
    ):
        lister.add_argument("--movies", help="catalogue, as Parquet or CSV")
        lister.add_argument(
            "--top-n", type=int, default=length, help="default: %(default)s"
        )
    for picker in (recommend, similar):
        picker.add_argument(
            "--ids", nargs="+", help="the ids to answer for; by default all"
        )
    for timed in (query, trending, stream):
        timed.add_argument(
            "--as-of", type=datetime.fromisoformat, help="UTC unless zoned"
        )
    for viewer in (query, trending):
        viewer.add_argument(
            "--output", help="Parquet folder to replace with the result"
        )
    for charter in (trending, stream):
        _add_settings_arguments(charter, TrendSettings)
    stream.add_argument(
        "kind", choices=["log", "watchlists", "histories", "popularity", "trending"]
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default catch up and stop"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    stream.add_argument(
        "--artifacts", help="where popularity is published, and read for trending"
    )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser, settings: type) -> None:
    """Offer every field of a settings class as an option of the same name."""
    for field in fields(settings):
        switch = {"action": argparse.BooleanOptionalAction}
        parser.add_argument(
            _to_option_flag(field.name),
            default=field.default,
            help="default: %(default)s",
            **(switch if field.type is bool else {"type": field.type}),
        )


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _settings(settings: type, args: Arguments):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )
