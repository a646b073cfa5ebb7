"""Tests comparing the generic operators with brute-force results on inputs with a hot key."""

import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bibliomart.operators.dedup import (
    keep_first_per_key,
    keep_last_per_key,
    deduplicate_within_batches,
)
from bibliomart.operators.frames import count_rows_per_frame, create_literal_df
from bibliomart.operators.joins import key_table, lookup_join, salted_join
from bibliomart.operators.numbering import (
    MAX_TOP_ROWS,
    get_nth_row,
    with_row_number,
    with_running_total,
)
from bibliomart.operators.overlap import common_elements, find_overlapping_pairs
from bibliomart.operators.sequences import GroupOrder, fill_forward, with_neighbours
from bibliomart.operators.splitting import (
    split_by_range,
    spread,
    build_expanding_ranges,
)
from bibliomart.scratch import materialize
from tests.comparing import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def events(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("hhhabcdefg"), number, rng.choice([None] * 12 + [1, 2]))
        for number in rng.sample(range(-300, 300), 400)
    ]
    return create_literal_df(spark, rows, "group string, number bigint, value int")


@pytest.fixture(scope="module")
def memberships() -> dict[str, set[int]]:
    """Return skewed sets: element 0 is in most sets, and one set contains most elements."""
    rng = random.Random(2)
    sets = {f"o{i}": {0, *rng.sample(range(25), rng.randint(0, 7))} for i in range(60)}
    return sets | {"everything": set(range(1, 25)), "alone": {99}}


def sets_to_df(spark, sets: dict[str, set[int]]):
    rows = [
        (set_id, element, element or None)
        for set_id, elements in sets.items()
        for element in elements
    ]
    return create_literal_df(spark, rows, "who string, what int, year int")


def test_keep_first_and_last_per_key_preserve_entire_rows(spark):
    rows = [("k", 2, "x", None), ("k", 1, None, 5), ("j", 3, "z", 6)]
    df = create_literal_df(spark, rows, "k string, n int, a string, b int")
    assert collect_sorted_rows(keep_first_per_key(df, "k", "n")) == [
        ("j", 3, "z", 6),
        ("k", 1, None, 5),
    ]
    assert collect_sorted_rows(keep_last_per_key(df, "k", "n")) == [
        ("j", 3, "z", 6),
        ("k", 2, "x", None),
    ]


def test_batch_deduplication_preserves_distinct_rows_and_reduces_duplicates(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "CAST(null AS int) AS value"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert collect_sorted_rows(deduplicated_df.distinct()) == collect_sorted_rows(
        df.distinct()
    )
    assert deduplicated_df.filter("key = -1").count() == 3


def test_window_over_skewed_group_is_distributed_across_tasks(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS group", "id * 1000 AS number"
    )
    neighbours_df = with_neighbours(
        df, GroupOrder.by_number("group", "number"), "number"
    )
    partition_counts = (
        neighbours_df.groupBy(F.spark_partition_id()).agg(F.count("next")).collect()
    )
    assert sum(next_count for _, next_count in partition_counts) == 9_999
    assert max(next_count for _, next_count in partition_counts) < 2_000


@pytest.mark.parametrize("block_bits", [[], [0], [4], [6, 3]])
def test_blockwise_windows_equal_whole_group_windows(events, block_bits):
    group_order = GroupOrder(
        "group", ["number"], [F.shiftright("number", bits) for bits in block_bits]
    )
    window = Window.partitionBy("group").orderBy("number")
    value = F.struct("value")
    neighbours_df = events.withColumns(
        {"previous": F.lag(value).over(window), "next": F.lead(value).over(window)}
    )
    assert collect_sorted_rows(
        with_neighbours(events, group_order, "value")
    ) == collect_sorted_rows(neighbours_df)
    filled_df = events.withColumn(
        "value", F.last("value", ignorenulls=True).over(window)
    )
    assert collect_sorted_rows(
        fill_forward(events, group_order, "value")
    ) == collect_sorted_rows(filled_df)


def test_row_numbers_and_running_totals_span_partitions(events, configure):
    configure(NO_COALESCE_CONF)
    numbers_df = events.select("number")
    sorted_numbers = [number for (number,) in collect_sorted_rows(numbers_df)]
    numbered_df = with_row_number(numbers_df, ["number"], "place", after=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (number, 2**40 + row_number)
        for row_number, number in enumerate(sorted_numbers, start=1)
    ]
    totals_df = with_running_total(numbers_df, ["number"], "number", "total")
    assert collect_sorted_rows(totals_df) == list(
        zip(sorted_numbers, accumulate(sorted_numbers), strict=True)
    )


def test_row_numbers_and_running_totals_handle_empty_input(events):
    assert with_row_number(events.limit(0), ["number"], "place").isEmpty()
    assert with_running_total(events.limit(0), ["number"], "number", "total").isEmpty()


@pytest.mark.parametrize("size", [5, MAX_TOP_ROWS + 5])
def test_get_nth_row_handles_small_and_large_offsets(spark, size):
    df = spark.range(size).selectExpr("id % 3 AS page", "-id AS place")
    sorted_rows = collect_sorted_rows(df)
    assert [get_nth_row(df, n) for n in (1, size - 1, size + 1)] == [
        sorted_rows[0],
        sorted_rows[-2],
        None,
    ]


def test_expanding_ranges_start_at_minimum_and_grow_to_all_rows(spark):
    ranges = [
        collect_sorted_rows(range_df)
        for range_df in build_expanding_ranges(spark.range(6400), "id", 50)
    ]
    assert [len(rows) for rows in ranges] == pytest.approx([100, 800, 6400], abs=2)
    assert all(rows == ranges[-1][: len(rows)] for rows in ranges)
    assert len(build_expanding_ranges(spark.range(0), "id", 1)) == 1


def test_only_small_input_is_repartitioned(spark, tmp_path):
    path = str(tmp_path / "100% one file")
    spark.range(0, 100, 1, 1).write.parquet(path)
    df = spark.read.parquet(path)
    assert (
        spread(df, max_bytes_per_core=10_000).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(df, max_bytes_per_core=0) is df


@pytest.mark.parametrize("parts", [1, 3])
def test_range_splits_are_ascending_and_contain_each_row_once(events, parts):
    ranges = [
        collect_sorted_rows(range_df.select("number"))
        for range_df in split_by_range(events, "number", parts)
    ]
    assert len(ranges) == parts
    assert [row for rows in ranges for row in rows] == collect_sorted_rows(
        events.select("number")
    )


def test_row_counts_include_empty_dataframes(events):
    counts_df = count_rows_per_frame(
        {"some": events, "none": events.limit(0)}, "name", "rows"
    )
    assert collect_sorted_rows(counts_df) == [("none", 0), ("some", 400)]


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(1, 7), (2, 1024), (3, 3), (4, 1024)]
)
def test_overlapping_pairs_match_brute_force(spark, memberships, min_shared, tile_size):
    expected = [
        (
            a,
            b,
            len(common),
            min(common - {0}, default=None),
            max(common - {0}, default=None),
        )
        for a, b in combinations(sorted(memberships), 2)
        if len(common := memberships[a] & memberships[b]) >= min_shared
    ]
    pairs_df = find_overlapping_pairs(
        sets_to_df(spark, memberships), "who", "what", min_shared, "year", tile_size
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_overlap_operators_avoid_quadratic_blowup_on_skewed_sets(spark):
    """Pairing all sets containing element -1, or all elements of set -1, would produce five billion rows."""
    size = 100_000
    entries = F.expr(
        "inline(array((id AS who, -1L AS what), (id AS who, id AS what), (-1L AS who, id AS what)))"
    )
    sets_df = materialize(
        spark.range(size).select(entries).union(spark.sql("SELECT -1L, -1L"))
    )
    assert (
        find_overlapping_pairs(sets_df, "who", "what", 2)
        .filter("a = -1 AND shared = 2")
        .count()
        == size
    )
    pairs_df = spark.range(size).selectExpr("-1L AS one", "id AS other")
    assert common_elements(pairs_df, sets_df, "who", "what").count() == 2 * size


def test_common_elements_equal_set_intersections(spark, memberships):
    rng = random.Random(3)
    sets = defaultdict(set, memberships)
    pairs = [
        *{tuple(rng.choices(list(sets), k=2)) for _ in range(80)},
        ("everything", "everything"),
        ("o1", "nobody"),
    ]
    common_df = common_elements(
        create_literal_df(spark, pairs, "x string, y string"),
        sets_to_df(spark, sets),
        "who",
        "what",
    )
    assert collect_sorted_rows(common_df) == sorted(
        (x, y, element) for x, y in pairs for element in sets[x] & sets[y]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_aqe_skew_join_against_aggregate(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key", how).agg(
        F.max("payload"), F.count("*")
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "id AS value")
    joined_df = salted_join(df, lookup_df, "key", shard_size=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert (
        max(hot_key_count for _, hot_key_count in partition_counts)
        < sum(hot_key_count for _, hot_key_count in partition_counts) / 3
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_key_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, configure, plans_of, limit, is_broadcast
):
    monkeypatch.setattr("bibliomart.operators.joins.MAX_BROADCAST_BYTES", limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df, metrics = key_table(
        spark.range(1000).selectExpr("id % 50 AS id"), keys=F.count("*")
    )
    matched_df = spark.range(100).join(keys_df, "id", "left_semi")
    assert (
        metrics["keys"],
        matched_df.count(),
        "BroadcastHashJoin" in plans_of(matched_df),
    ) == (50, 50, is_broadcast)
