import itertools
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit, repeat, spark_partition_id

from pedalcast.operators import cleaning, columns, joins, merge, ordered, quality
from tests.builders import make_df
from tests.compare import sort_rows, max_partition_size, rows_of


def make_skewed_keys(rng, n_rows):
    """Generate skewed keys: one hot key covers about half of the rows, and some keys are null."""
    return [
        rng.choice([0, 0, 0, 0, 1, 2, rng.randrange(3, 60), None])
        for _ in range(n_rows)
    ]


def test_drops_all_rows_with_duplicate_keys(spark):
    rows = list(zip(make_skewed_keys(random.Random(1), 200), itertools.count()))
    key_counts = Counter(key for key, _ in rows)
    df = make_df(spark, "key INT, value INT", rows)
    expected = sort_rows(row for row in rows if key_counts[row[0]] == 1)
    assert rows_of(cleaning.drop_duplicated_keys(df, ["key"])) == expected
    assert (
        rows_of(cleaning.filter_by_keys(df, cleaning.find_singleton_keys(df, ["key"])))
        == expected
    )


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        "key INT, seq INT, value DOUBLE",
        [(1, 1, 5.0), (1, 3, None), (1, 2, 7.0), (2, 1, 9.0)],
    )
    assert rows_of(cleaning.keep_latest(df, ["key"], "seq")) == [
        (1, 3, None),
        (2, 1, 9.0),
    ]


def test_null_nan_and_na_markers_count_as_missing(spark):
    df = make_df(
        spark,
        "text STRING, number DOUBLE",
        [("a", 1.0), ("NA", 1.0), (None, 1.0), ("a", float("nan")), ("a", None)],
    )
    assert rows_of(cleaning.drop_incomplete_rows(df)) == [("a", 1.0)]
    assert rows_of(cleaning.nullify_missing(df)) == [
        (None, 1.0),
        (None, 1.0),
        ("a", None),
        ("a", None),
        ("a", 1.0),
    ]


def test_union_aligns_columns_by_name(spark):
    union_df = columns.union_by_name(
        make_df(spark, "a INT, b INT", [(1, 2)]),
        make_df(spark, "c INT, a INT", [(3, 4)]),
    )
    assert rows_of(union_df, "a", "b", "c") == [(1, 2, None), (4, None, 3)]


def test_explode_parallel_arrays_requires_equal_lengths(spark):
    schema = "key INT, a ARRAY<INT>, b ARRAY<INT>"
    equal_length_df = make_df(spark, schema, [(1, [1, 2], [3, None]), (2, [], [])])
    assert rows_of(columns.explode_parallel_arrays(equal_length_df, ["a", "b"])) == [
        (1, 0, 1, 3),
        (1, 1, 2, None),
    ]
    with pytest.raises(PySparkException, match="differ in length"):
        columns.explode_parallel_arrays(
            make_df(spark, schema, [(1, [1, 2], [3])]), ["a", "b"]
        ).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    fact_df = make_df(
        spark,
        "key INT, fact INT",
        zip(make_skewed_keys(random.Random(2), 4_000), itertools.count()),
    )
    dim_df = make_df(
        spark,
        "key INT, label STRING",
        [(key, str(key)) for key in (None, 0, 2, 5, 7, 99)],
    )
    assert rows_of(joins.skew_safe_join(fact_df, dim_df, ["key"], how)) == rows_of(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize(
    ("key", "fact"),
    [("0L", "id"), ("0L", "0L"), ("NULL", "0L")],
    ids=["hot", "same", "null"],
)
def test_salted_join_spreads_hot_key_across_partitions(spark, uncoalesced, key, fact):
    fact_df = spark.range(200_000).selectExpr(
        f"if(id % 4 > 0, {key}, id) AS key", f"if(id % 4 > 0, {fact}, id) AS fact"
    )
    joined_df = joins.skew_safe_join(
        fact_df, make_df(spark, "key BIGINT, label STRING", [(0, "hot")]), ["key"]
    )
    assert joined_df.count() == 200_000 and max_partition_size(joined_df) < 50_000


def test_salted_join_partitioning_is_independent_of_input_order(spark, uncoalesced):
    def get_partition_assignments(fact_rows):
        joined_df = joins.skew_safe_join(
            make_df(spark, "key INT, fact INT", fact_rows).coalesce(1), dim_df, ["key"]
        )
        return rows_of(joined_df.select("fact", spark_partition_id()))

    rows = [(0, i % 7) for i in range(3_000)]
    dim_df = make_df(spark, "key INT", [(0,)])
    assert get_partition_assignments(rows) == get_partition_assignments(
        random.Random(0).sample(rows, len(rows))
    )


def test_hot_keys_are_detected_by_share_of_total_rows(spark):
    count_expr = "CASE id WHEN 0 THEN 9000000 WHEN 1 THEN 300 ELSE 200 END AS count"
    key_counts_df = spark.range(50_000).selectExpr("id AS key", count_expr)
    assert rows_of(joins._find_hot_keys(key_counts_df, ["key"]), "_hot.key") == [(0,)]


def test_fits_broadcast_uses_measured_size(spark):
    assert joins.fits_broadcast(spark.range(1_000))
    assert not joins.fits_broadcast(
        spark.range(1_000).select(repeat(lit("x"), 20_000).alias("text"))
    )


@pytest.mark.parametrize("width", [1, 7, 10_000, None])
def test_lag_and_lead_cross_bucket_boundaries(spark, width):
    rng = random.Random(3)
    rows = list(
        zip(make_skewed_keys(rng, 150), rng.sample(range(-300, 300), 150), strict=True)
    )
    df = make_df(spark, "key INT, seq BIGINT", rows)
    result_df = ordered.with_previous(df, ["key"], col("seq"), ["seq"], width)
    result_df = ordered.with_next(result_df, ["key"], col("seq"), ["seq"], width)

    def get_lag_and_lead(key, seq):
        padded_seqs = [
            None,
            *sorted(other_seq for other_key, other_seq in rows if other_key == key),
            None,
        ]
        return (
            padded_seqs[padded_seqs.index(seq) - 1],
            padded_seqs[padded_seqs.index(seq) + 1],
        )

    expected = sort_rows((*row, *get_lag_and_lead(*row)) for row in rows)
    assert rows_of(result_df, "key", "seq", "previous.seq", "next.seq") == expected


def test_sparse_sequence_is_split_into_full_buckets(spark, uncoalesced):
    polls_df = spark.range(200_000).selectExpr(
        "1 AS place_id", "id * 1000000 AS poll_seq"
    )
    indexed_df = ordered.with_position(polls_df, ["place_id"], col("poll_seq"), "turn")
    bucket_sizes = rows_of(
        indexed_df.groupBy(floor(col("turn") / ordered.BUCKET_ROWS)).count(), "count"
    )
    assert len(bucket_sizes) < 40 and max(bucket_sizes) == (ordered.BUCKET_ROWS,)

    lagged_df = ordered.with_previous(
        polls_df, ["place_id"], col("poll_seq"), ["poll_seq"]
    )
    consecutive_df = lagged_df.filter("poll_seq - previous.poll_seq = 1000000")
    assert (
        consecutive_df.count() == 199_999
        and max_partition_size(consecutive_df) <= 70_000
    )


def test_running_peak_matches_sequential_cumulative_sum(spark):
    rng = random.Random(4)
    deltas_by_key = {
        key: [rng.randrange(-3, 4) for _ in range(rng.randrange(1, 60))]
        for key in range(20)
    }
    rows = [
        (key, instant, delta)
        for key, deltas in deltas_by_key.items()
        for instant, delta in enumerate(deltas)
    ]
    df = make_df(spark, "key INT, instant INT, change BIGINT", rows)
    peaks_df = ordered.running_peak(
        df, ["key"], "instant", col("change"), floor(col("instant") / 7), ["change"]
    )
    running_sums = {
        key: list(itertools.accumulate(deltas)) for key, deltas in deltas_by_key.items()
    }
    assert rows_of(peaks_df) == [
        (key, sums[-1], max(sums), sums.index(max(sums)))
        for key, sums in running_sums.items()
    ]


@pytest.mark.parametrize("width", [0.01, 3, 1e6])
def test_lower_median_is_exact(spark, width):
    rng = random.Random(5)
    values = {
        key: sorted(rng.randrange(-40, 40) / 4 for _ in range(key + 1))
        for key in range(25)
    }
    values[25] = [float("-inf"), float("inf"), float("inf")]
    rows = [
        (key, value, count)
        for key, group in values.items()
        for value, count in Counter(group).items()
    ]
    medians_df = ordered.lower_median(
        make_df(spark, "key INT, value DOUBLE, n BIGINT", rows),
        ["key"],
        "value",
        "n",
        width,
    )
    assert rows_of(medians_df) == [
        (key, group[(len(group) - 1) // 2], len(group)) for key, group in values.items()
    ]


def test_upsert_matches_row_by_row_merge(spark):
    rng = random.Random(6)
    target_rows = [
        (key, rng.choice([1.0, 2.0, None])) for key in make_skewed_keys(rng, 60)
    ]
    source_rows = [
        (key, rng.choice([3.0, 4.0, None]), seq)
        for seq, key in enumerate(make_skewed_keys(rng, 60))
    ]
    expected = list(target_rows)
    for key, value, _ in source_rows:
        if key is not None and any(row[0] == key for row in expected):
            expected = [(key, value) if row[0] == key else row for row in expected]
        else:
            expected.append((key, value))

    source_df = make_df(spark, "key INT, value DOUBLE, seq INT", source_rows)
    merged_df = merge.upsert(
        make_df(spark, "key INT, value DOUBLE", target_rows), source_df, ["key"], "seq"
    )
    assert rows_of(merged_df) == sort_rows(expected)
    rerun_df = merge.upsert(merged_df, source_df, ["key"], "seq")
    assert rows_of(rerun_df.filter("key IS NOT NULL")) == sort_rows(
        row for row in expected if row[0] is not None
    )


def test_ledger_adds_and_retracts_each_key_at_most_once(spark):
    ledger = []
    batches = [
        [("a", 1, 10), ("b", 2, 20), ("c", 1, 30)],
        [("a", 3, 11), ("b", 1, 21), ("d", 1, 40)],
        [("a", 1, 12)],
    ]
    for batch in batches:
        batch_df = make_df(spark, "key STRING, copies INT, fact INT", batch)
        ledger_df = make_df(spark, "key STRING, sign INT, fact INT", ledger)
        ledger += rows_of(merge.compute_ledger_entries(batch_df, ledger_df, "key"))
    assert ledger == [
        ("a", 1, 10),
        ("b", 0, 20),
        ("c", 1, 30),
        ("a", -1, 10),
        ("d", 1, 40),
    ]


def test_not_null_checks_pass_on_empty_table(spark):
    df = make_df(spark, "a INT, b INT", [(1, None), (2, 3)])
    assert rows_of(quality.not_null_report(df, ["a", "b"])) == [
        ("a", 2, 0, True),
        ("b", 2, 1, False),
    ]
    assert rows_of(quality.not_null_report(df.limit(0), ["b"])) == [("b", 0, 0, True)]


@pytest.mark.parametrize("keys", [[1, 1, 2], [1, None]])
def test_primary_key_check_rejects_duplicates_and_nulls(spark, keys):
    quality.require_primary_key(make_df(spark, "key INT", [(1,), (2,)]), ["key"])
    with pytest.raises(quality.DataQualityError):
        quality.require_primary_key(
            make_df(spark, "key INT", [(key,) for key in keys]), ["key"]
        )
