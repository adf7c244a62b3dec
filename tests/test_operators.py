import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
)

from closingbell.operators.asof import asof_join
from closingbell.operators.components import connected_components
from closingbell.operators.ordered import (
    consecutive_runs,
    add_lags_and_totals,
    add_sequential_ids,
    add_monotonic_ids,
)
from closingbell.operators.skew import (
    HOT_KEY_ROWS_CONF,
    SORT_ROWS_CONF,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from closingbell.runtime import create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan, rows, settings

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture(scope="module")
def events():
    """Generate skewed (key, position, value) rows with two hot keys, one of them null."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{i % 20}" for i in range(60)]
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([1, 1, 1, 1, 2, None]))
        for position, key in enumerate(keys)
    ]


def make_events_df(spark, events):
    return create_local_dataframe(spark, events, "key string, position int, value int")


def group_by_key(events):
    return [
        [event for event in events if event[0] == key]
        for key in {event[0] for event in events}
    ]


def test_detects_hot_keys(spark, events):
    assert sorted(find_hot_keys(make_events_df(spark, events), ["key"]).values()) == [
        20,
        60,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    skewed_df = make_events_df(spark, events + events[:50])
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)],
        "key string, tag int",
    )
    assert rows(salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("text_bytes", "broadcast"), [(1, True), (40 << 20, False)])
def test_lookup_join_broadcasts_only_small_tables(spark, events, text_bytes, broadcast):
    lookup_df = spark.range(1).select(
        lit("hot").alias("key"),
        repeat(col("id").cast("string"), text_bytes).alias("text"),
    )
    joined_df = lookup_join(
        make_events_df(spark, events), lookup_df, ["key"], "left_semi"
    )
    assert (
        "Broadcast" in get_executed_plan(joined_df),
        "_salt" in get_executed_plan(joined_df),
    ) == (broadcast, not broadcast)
    assert joined_df.count() == 300


def test_salted_join_spreads_hot_key_across_partitions(spark, events):
    lookup_df = create_local_dataframe(spark, [("hot", 1)], "key string, tag int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(make_events_df(spark, events), lookup_df, ["key"])
        rows_per_partition = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(rows_per_partition.values()) < 150


def test_salted_join_rejects_full_outer_join(spark, events):
    with pytest.raises(ValueError, match="full"):
        salted_join(
            make_events_df(spark, events),
            make_events_df(spark, events),
            ["key"],
            "full",
        )


def test_sequential_ids_are_consecutive_in_sort_order(spark, events):
    numbered_df = add_sequential_ids(
        make_events_df(spark, events[::-1]).repartition(7), ["position"], after=2**40
    )
    assert rows(numbered_df, "position", "id") == [
        (position, 2**40 + position + 1) for position in range(len(events))
    ]


def test_duplicate_rows_get_distinct_ids(spark):
    assert rows(
        add_sequential_ids(make_events_df(spark, [("a", 1, 1)] * 40), ["position"]),
        "id",
    ) == [(n,) for n in range(1, 41)]


def test_lags_and_running_totals_carry_across_slices(spark, events):
    expected = [
        (
            *event,
            group[index - 1][2] if index else None,
            sum(value or 0 for _, _, value in group[:index]),
        )
        for group in group_by_key(events[::-1])
        for index, event in enumerate(group)
    ]
    value = col("value")
    result_df = add_lags_and_totals(
        make_events_df(spark, events),
        ["key"],
        [desc("position")],
        {"before": value},
        {"total": value},
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("one_long_run", [False, True])
def test_consecutive_runs_are_merged_across_slices(spark, events, one_long_run):
    events = [
        (key, position, 1 if one_long_run else value) for key, position, value in events
    ]
    expected = []
    for group in group_by_key(events):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[2])]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            expected.append(
                (
                    run[0][0],
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    runs = consecutive_runs(
        make_events_df(spark, events),
        ["key"],
        ["position"],
        col("value"),
        {"size": lit(1)},
    )
    assert_same_rows(
        rows(
            runs,
            "key",
            "label",
            "first.position",
            "last.position",
            "next.position",
            "size",
        ),
        expected,
    )


def test_results_are_independent_of_sort_parallelism(spark, events):
    def compute_results():
        df = make_events_df(spark, events)
        value = col("value")
        lagged_df = add_lags_and_totals(
            df, ["key"], [desc("position")], {"before": value}, {"total": value}
        )
        runs_df = consecutive_runs(df, ["key"], ["position"], value, {"size": lit(1)})
        return rows(lagged_df), rows(
            runs_df,
            "key",
            "label",
            "first.position",
            "last.position",
            "next.position",
            "size",
        )

    expected = compute_results()
    with settings(spark, {SORT_ROWS_CONF: "10"}):
        assert compute_results() == expected


def test_asof_join_matches_strictly_earlier_rows_and_preserves_nulls(spark):
    left_df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 2), ("a", 3), ("a", 9), ("b", 9)],
        "key string, time int",
    )
    right_df = create_local_dataframe(
        spark,
        [("a", 2, "x"), ("a", 5, None), ("a", None, "y")],
        "key string, time int, tag string",
    )
    assert [
        tag for _, _, tag in rows(asof_join(left_df, right_df, ["key"], "time"))
    ] == [None, None, "x", None, None]


def test_connected_components_handles_long_chain_star_and_cycle(spark, monkeypatch):
    monkeypatch.setattr("closingbell.operators.components._MAX_LINKS_TO_BROADCAST", 100)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components_df = connected_components(
        create_local_dataframe(
            spark, [*chain, *star, *cycle, (5000, 5000)], "a int, b int"
        )
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(members_df, "nodes") == [
        (list(range(301)),),
        (list(range(1000, 1200)),),
        ([2000, 2001, 2002],),
    ]


@pytest.mark.parametrize("place", [None, "place"])
@pytest.mark.parametrize(
    "groups", [(5, 6, 9), (-(2**62), 0, 2**62)], ids=["nearly consecutive", "far apart"]
)
def test_monotonic_ids_are_unique_and_ordered_for_dense_and_sparse_keys(
    spark, groups, place
):
    records = [
        (group, position)
        for size, group in enumerate(groups, 1)
        for position in range(1, size + 1)
    ]
    numbered_df = add_monotonic_ids(
        create_local_dataframe(spark, records[::-1], "page bigint, place int"),
        ["page", "place"],
        100,
        place,
    )
    ids = [row[-1] for row in rows(numbered_df)]
    assert (
        ids == sorted(set(ids))
        and len(ids) == len(records)
        and 100 < ids[0] < ids[-1] < 200
    )
    assert place is None or "Exchange" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("place", [None, "place"])
def test_monotonic_ids_are_independent_of_hot_key_threshold(spark, place):
    records = [
        (page, position)
        for page, size in ((1, 300), (2, 1), (4, 40))
        for position in range(1, size + 1)
    ]
    pages_df = create_local_dataframe(
        spark, records[::-1], "page bigint, place int"
    ).repartition(3)
    for hot_key_threshold in (5, 299, 300):
        with settings(spark, {HOT_KEY_ROWS_CONF: str(hot_key_threshold)}):
            numbered_rows = rows(
                add_monotonic_ids(pages_df, ["page", "place"], 7, place)
            )
        assert numbered_rows == [
            (page, position, 7 + 300 * (page - 1) + position)
            for page, position in records
        ]
