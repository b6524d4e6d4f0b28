"""Tests for tables, CSV deliveries, the poster cache, artifacts and the shared directory."""

import csv
import json
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingscope.dataset import Dataset
from ratingscope.jobs.ingest import convert_dataset, ingest_deliveries
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.session import session_settings
from ratingscope.sources import csv_files, filesystem, scratch
from ratingscope.sources.poster_cache import load_poster_cache, save_poster_cache
from ratingscope.sources.tables import (
    SchemaError,
    conform_to_schema,
    create_local_dataframe,
)
from tests.helpers import collect_multiset, get_physical_plan, collect_sorted_rows

DELIVERY = {
    "ratings": ["1,10,4.0,100", "2,10,,100"],
    "tags": ["1,10,fun,100"],
    "movies": ['10,"Say ""Hi"", Bob (1999)",Drama'],
    "links": ["10,0114709,862"],
}


def write_delivery(directory, **overrides):
    """Write a CSV delivery. Each override replaces a file's rows, or omits the file if None."""
    directory.mkdir(parents=True, exist_ok=True)
    for spec in csv_files.CSV_FILES:
        if (lines := (DELIVERY | overrides)[spec.name]) is not None:
            (directory / spec.file_name).write_text("\r\n".join([spec.header, *lines]))
    return str(directory)


def test_validates_input_schema_and_table_existence(spark, tmp_path):
    int_df = create_local_dataframe(
        spark, [(1, 2, 4, 3)], "user_id int, movie_id int, rating int, rated_at int"
    )
    assert (
        conform_to_schema(int_df, TABLE_SCHEMAS["ratings"]).schema
        == TABLE_SCHEMAS["ratings"]
    )
    invalid_df = int_df.selectExpr("user_id", "movie_id", "string(rating) AS rating")
    with pytest.raises(
        SchemaError,
        match="rating as string instead of double and lacks column rated_at",
    ):
        conform_to_schema(invalid_df, TABLE_SCHEMAS["ratings"])
    with pytest.raises(FileNotFoundError, match="has no table ratings"):
        Dataset(spark, str(tmp_path)).table("ratings")


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(Dataset(spark, small_dir).popularity)
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(user_id)" in plan


SINGLE_LINE_TEXT = st.text(
    st.sampled_from('",\\ #\t') | st.characters(exclude_categories=["Cs", "Cc"]),
    max_size=8,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(SINGLE_LINE_TEXT, SINGLE_LINE_TEXT), min_size=50, max_size=50),
    st.booleans(),
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, text_pairs, quote_all):
    path = tmp_path_factory.mktemp("csv") / "movies.csv"
    rows = [(movie_id, *fields) for movie_id, fields in enumerate(text_pairs)]
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(
            file, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        )
        writer.writerows([("movieId", "title", "genres"), *rows])
    expected = [
        (movie_id, title or None, genres or None) for movie_id, title, genres in rows
    ]
    assert (
        collect_sorted_rows(csv_files.read_csv(spark, str(path), csv_files.MOVIES_CSV))
        == expected
    )


def test_unpack_splits_large_files_into_parts_with_headers(
    spark, awkward_dir, tmp_path
):
    def unpack_and_read(lines_per_part):
        output_dir = str(tmp_path / str(lines_per_part))
        lines_df = Dataset(spark, awkward_dir).table("csv_lines")
        csv_files.unpack_deliveries(
            lines_df, output_dir, [csv_files.TAGS_CSV], lines_per_part
        )
        deliveries = csv_files.list_deliveries(spark, output_dir)
        return collect_multiset(
            csv_files.read_delivered(spark, deliveries, csv_files.TAGS_CSV)
        )

    assert unpack_and_read(4) == unpack_and_read(1000)
    parts = list(tmp_path.glob("4/delivery_id=1/**/part-*"))
    assert len(parts) == 5
    assert all(
        part.read_text("utf-8").startswith("userId,movieId,tag,timestamp\n")
        for part in parts
    )


def test_ingest_rejects_incomplete_deliveries_and_overwrites_redeliveries(
    spark, tmp_path, caplog
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    target = str(tmp_path / "tables")
    write_delivery(first_dir / "1")
    write_delivery(first_dir / "2")
    write_delivery(first_dir / "3", links=None)
    summary_df = ingest_deliveries(spark, str(first_dir), target)
    assert collect_sorted_rows(summary_df.filter("table_name = 'ratings'")) == [
        (n, "ratings", 2, 1, 1) for n in (1, 2)
    ]
    assert "Delivery 3 is refused: it lacks links.csv" in caplog.text

    write_delivery(second_dir / "2", ratings=["7,11,5.0,100"], tags=[])
    summary_df = ingest_deliveries(spark, str(second_dir), target)
    expected = [(2, "links", 1), (2, "movies", 1), (2, "ratings", 1), (2, "tags", 0)]
    assert (
        collect_sorted_rows(summary_df, "delivery_id", "table_name", "row_count")
        == expected
    )
    ratings_df = spark.read.parquet(f"{target}/ratings")
    assert collect_sorted_rows(ratings_df, "delivery_id", "user_id") == [
        (1, 1),
        (1, 2),
        (2, 7),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{target}/tags"), "delivery_id") == [
        (1,)
    ]


def test_parquet_conversion_matches_csv_source(spark, tmp_path):
    source = write_delivery(tmp_path / "csv")
    target = str(tmp_path / "parquet")
    assert dict(convert_dataset(spark, source, target).collect())["ratings"] == 2
    for name in ("ratings", "movie_tags", "movies", "movie_links"):
        assert collect_multiset(Dataset(spark, source).table(name)) == collect_multiset(
            Dataset(spark, target).table(name)
        )
    assert collect_sorted_rows(Dataset(spark, target).table("movie_links")) == [
        (10, "0114709", "862")
    ]
    with pytest.raises(FileNotFoundError, match="tags.csv"):
        convert_dataset(spark, write_delivery(tmp_path / "short", tags=None), target)


@pytest.mark.parametrize("posters", [{}, {"1": "/a.jpg", "": "", 'é"\\': "/{🎬}\n,"}])
def test_poster_cache_round_trips_as_single_json_object(spark, tmp_path, posters):
    path = tmp_path / "poster_cache.json"
    assert load_poster_cache(spark, str(path)).collect() == []
    path.write_text('{"stale": "/old.jpg"}')
    save_poster_cache(
        create_local_dataframe(spark, list(posters.items()), TABLE_SCHEMAS["posters"]),
        str(path),
    )
    assert json.loads(path.read_text("utf-8")) == posters
    assert dict(load_poster_cache(spark, str(path)).collect()) == posters


def test_scratch_tables_use_configured_checkpoint_directory(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_preserves_preexisting_and_excluded_directories(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    created_dirs = filesystem.CreatedFolders(spark)
    for name in ("theirs", "spent", "needed"):
        created_dirs.create(str(tmp_path / name))
    created_dirs.remove_all_but([str(tmp_path / "needed")])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["needed", "theirs"]


def test_skips_only_leading_header_and_empty_or_space_only_lines(spark, tmp_path):
    (tmp_path / "source" / "1").mkdir(parents=True)
    for spec in csv_files.CSV_FILES:
        lines = [
            spec.header,
            "",
            "  ",
            "\t",
            " \x01 ",
            DELIVERY[spec.name][0],
            spec.header,
        ]
        (tmp_path / "source" / "1" / spec.file_name).write_text("\n".join(lines))
    deliveries = csv_files.list_deliveries(spark, str(tmp_path / "source"))
    for spec in csv_files.CSV_FILES:
        df = csv_files.read_delivered(spark, deliveries, spec)
        assert collect_multiset(df, "delivery_id", "movie_id") == {
            (1, 10): 1,
            (1, None): 3,
        }
    summary_df = ingest_deliveries(
        spark, str(tmp_path / "source"), str(tmp_path / "target")
    )
    assert collect_multiset(summary_df, "row_count") == {(4,): 4}
