from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from pedalcast import workspace
from pedalcast.sources.bucketed import BucketedTable
from pedalcast.sources.formats import CSV, GZIP_CSV, JSON_LINES, PARQUET
from pedalcast.sources.loose_csv import read_csv_with_inferred_types
from pedalcast.sources.tables import SchemaMismatchError, Table
from pedalcast.sources.warehouse import Warehouse
from tests.builders import at, cleaned, make_df, raw_ride
from tests.compare import rows_of


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_unpublished_table_raises_without_fallback_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(or_empty=spark.range(1).schema).isEmpty()


def test_draft_is_not_visible_until_published(spark, table):
    table.replace(spark.range(2), step="first", kept=1)
    draft = table.draft(spark.range(5, 7))
    assert (ids(table.read()), ids(draft.read())) == ([0, 1], [5, 6])
    draft.publish(step="second")
    assert (ids(table.read()), table.note("step"), table.note("kept")) == (
        [5, 6],
        "second",
        1,
    )


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('broken on purpose')) AS id"
            )
        )
    assert ids(table.read()) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_concurrent_write_conflict_rejects_stale_draft(spark, table):
    stale_draft = table.draft(spark.range(1))
    table.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert ids(table.read()) == [0, 1, 2]


def test_appending_partition_is_idempotent(spark, table):
    for partition_name, start_id in [("a", 0), ("b", 5), ("b", 5)]:
        table.draft_part(partition_name, spark.range(start_id, start_id + 2)).publish()
    assert (ids(table.read()), ids(table.read(["b"]))) == ([0, 1, 5, 6], [5, 6])


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "1 AS name"], ["id", "'a' AS name", "1 AS more"]],
    ids=str,
)
def test_schema_mismatch_is_rejected_and_preserves_existing_rows(spark, table, columns):
    table_with_schema = replace(
        table, schema=StructType.fromDDL("id BIGINT, name STRING")
    )
    mismatched_df = spark.range(5).selectExpr(columns)
    with pytest.raises(SchemaMismatchError):
        table_with_schema.replace(mismatched_df)
    table_with_schema.replace(spark.range(2).selectExpr("'a' AS name", "id"))
    for write in (
        table.replace,
        partial(table.draft_part, "more"),
        partial(table.draft_parts, [], part=lit("more")),
    ):
        with pytest.raises(SchemaMismatchError):
            write(mismatched_df)
    assert rows_of(table.read()) == [(0, "a"), (1, "a")]


def test_schema_change_requires_full_overwrite(spark, table):
    table.replace(spark.range(2))
    string_ids_df = spark.range(1).selectExpr("string(id) AS id")
    with pytest.raises(SchemaMismatchError):
        replace(table, schema=string_ids_df.schema).draft_part("more", string_ids_df)
    replace(table, schema=string_ids_df.schema).replace(string_ids_df)
    assert rows_of(table.read()) == [("0",)]


def test_bucketed_table_keeps_partitions_and_leaves_no_persistent_catalog_entries(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path / "it's here"), key="id", n_buckets=3)
    for partition_name, start_id in [("a", 0), ("b", 5), ("b", 10)]:
        table.draft_part(partition_name, spark.range(start_id, start_id + 3)).publish()
    assert ids(table.read().join(spark.range(1, 12).hint("shuffle_hash"), "id")) == [
        1,
        2,
        10,
        11,
    ]
    assert ids(table.read(["a"])) == [0, 1, 2] and all(
        entry.isTemporary for entry in spark.catalog.listTables()
    )


def test_overwrites_only_specified_partitions(spark, table):
    partition_key = floor(col("id") / 10).cast("string")
    table.draft_parts([], spark.range(0, 30, 5), partition_key).publish()
    files_before = table.read(["0"]).inputFiles()
    table.draft_parts(["1", "2"], spark.range(11, 13), partition_key).publish()
    assert ids(table.read()) == [0, 5, 11, 12]
    assert table.read(["0"]).inputFiles() == files_before
    with pytest.raises(ValueError, match="not being replaced"):
        table.draft_parts(["1"], spark.range(3), partition_key)


@pytest.mark.parametrize(
    "file_format",
    [CSV, GZIP_CSV, JSON_LINES, PARQUET],
    ids=["csv", "gzip", "json", "parquet"],
)
def test_values_round_trip_in_each_format(spark, tmp_path, file_format):
    strings = [
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "\x00",
        "\ufeff",
        "é\u2028",
        "4014.10",
        "x" * 5000,
        None,
    ]
    numbers = [0.1 + 0.2, -74.00000000000001, 1e-300, float("inf"), None]
    timestamps = [at("2024-03-10 02:30:00.000001"), at("0001-01-01 00:00"), None]
    rows = [
        (
            strings[i % len(strings)],
            numbers[i % len(numbers)],
            timestamps[i % len(timestamps)],
            i,
            strings[-i % len(strings)],
        )
        for i in range(40)
    ]
    source_df = make_df(
        spark,
        "first STRING, number DOUBLE, moment TIMESTAMP_NTZ, id INT, last STRING",
        rows,
    )
    table = Table(spark, str(tmp_path), file_format)
    table.replace(source_df)
    assert rows_of(table.read()) == rows_of(source_df)


def test_csv_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CSV.read(
            spark, str(tmp_path), make_df(spark, "a INT, b INT", []).schema
        ).collect()


def test_type_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("whole,a.b,text,blank\n1,2,3,\nNA,2.5,x,null\n")
    df = read_csv_with_inferred_types(spark, str(tmp_path))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("a.b", "double"),
        ("text", "string"),
        ("blank", "string"),
    ]
    assert rows_of(df) == [(None, 2.5, "x", None), (1, 2.0, "3", None)]


def test_stored_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.store("raw_data", "numbers", spark.range(3))
    sql_df = spark.sql("SELECT * FROM raw_data_numbers")
    assert (
        ids(sql_df) == ids(warehouse.table("raw_data", "numbers").read()) == [0, 1, 2]
    )


def test_new_session_registers_only_published_tables(spark, warehouse):
    warehouse.table("raw_data", "rides").replace(
        cleaned(spark, [raw_ride("published")])
    )
    warehouse.table("raw_data", "rides").draft(cleaned(spark, [raw_ride("unfinished")]))
    warehouse.table("analytics", "unfinished").draft(spark.range(1))
    session = spark.newSession()
    assert Warehouse(session, warehouse.root).offer_tables() == [("raw_data", "rides")]
    assert rows_of(session.sql("SELECT ride_id FROM raw_data_rides")) == [
        ("published",)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert (
        Path(workspace.get_checkpoint_dir(spark).removeprefix("file:"))
        in Path(file.removeprefix("file:")).parents
    )


def test_finished_computation_deletes_only_its_own_intermediate_results(spark):
    def compute():
        intermediate_dfs.extend(
            workspace.materialize(existing_df.limit(count)) for count in (1, 2)
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    existing_df = workspace.materialize(spark.range(3))
    intermediate_dfs = []
    assert (workspace.materialize_alone(compute).count(), existing_df.count()) == (3, 3)
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
