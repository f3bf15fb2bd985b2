"""Compare the generic operators with brute-force implementations on data with a skewed key."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count, isnull

from haulhouse.operators.constraints import (
    Field,
    TableDefinition,
    conform,
    count_violations,
)
from haulhouse.operators.graphs import connected_components, shortest_paths
from haulhouse.operators.joins import union_with_label, lookup_join
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import discard, materialise
from haulhouse.operators.percentiles import summarise_with_percentiles
from haulhouse.operators.sequences import with_previous, with_running_totals
from haulhouse.operators.skew import hot_keys
from haulhouse.sources import folders
from tests import brute_force
from tests.compare import sort_rows, collect_rows, collect_values
from tests.samples import create_df
from tests.settings import overridden

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture(scope="module")
def sequence() -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.choice(SKEWED_KEYS), position, rng.randint(-5, 9))
        for position in range(400)
    ]


@pytest.fixture
def many_slices(spark):
    settings = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, settings):
        yield


def test_latest_per_key_ranks_nulls_lowest_and_keeps_null_keys(spark):
    df = create_df(
        spark,
        "id string, at int, tie string",
        [("a", 1, "z"), ("a", 2, None), ("a", 2, "")],
    )
    df = df.union(
        create_df(
            spark,
            "id string, at int, tie string",
            [("a", None, "z"), *[(None, None, None)] * 2],
        )
    )
    assert collect_rows(latest_per_key(df, ["id"], ["at", "tie"])) == [
        (None, None, None),
        ("a", 2, ""),
    ]


def test_lookup_join_preserves_rows_and_does_not_match_null_keys(spark):
    df = create_df(spark, "id string", [("a",), ("a",), ("A",), (None,)])
    lookup_df = create_df(spark, "id string, size int", [("a", 1), (None, 2)])
    assert collect_rows(lookup_join(df, lookup_df, "id")) == [
        (None, None),
        ("A", None),
        ("a", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, sequence, how):
    df = create_df(spark, "id string, place int, amount int", sequence).repartition(5)
    lookup_df = create_df(
        spark, "id string, size int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    salted_df = lookup_join(
        df, lookup_df, "id", how, hot=isnull("id") | col("id").isin("hot", "b")
    )
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "id", how))


def test_union_with_label_aligns_columns_by_name(spark):
    dfs_by_label = {
        "old": create_df(spark, "a int", [(1,)]),
        "new": create_df(spark, "b int, a int", [(2, 3)]),
    }
    assert collect_rows(union_with_label("part", dfs_by_label), "part", "a", "b") == [
        ("new", 3, 2),
        ("old", 1, None),
    ]


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_hot_keys_respects_row_count_threshold(spark, sequence):
    df = create_df(spark, "id string, place int, amount int", sequence)
    assert hot_keys(df, ["id"]) is None
    assert set(collect_values(df.filter(hot_keys(df, ["id"], min_rows=100)), "id")) == {
        "hot"
    }


@pytest.mark.parametrize(
    "min_rows", [1, 100, 1_000], ids=["all hot", "one hot", "none hot"]
)
def test_skew_aware_windows_match_brute_force(spark, many_slices, sequence, min_rows):
    df = create_df(spark, "id string, place int, amount int", sequence)
    is_hot_key = hot_keys(df, ["id"], min_rows)
    expected_lags, expected_totals = [], []
    for key in set(SKEWED_KEYS):
        positions, amounts = zip(
            *(
                (position, amount)
                for row_key, position, amount in sequence
                if row_key == key
            )
        )
        expected_lags += zip(positions, (None, *amounts))
        expected_totals += zip(positions, accumulate(amounts))

    lagged_df = with_previous(df, ["id"], ["place"], ["amount"], is_hot_key)
    assert collect_rows(lagged_df, "place", "previous.amount") == sort_rows(
        expected_lags
    )
    totals_df = with_running_totals(
        df, ["id"], ["place"], {"total": col("amount")}, is_hot_key
    )
    assert collect_rows(totals_df, "place", "total") == sort_rows(expected_totals)


@pytest.mark.parametrize("band_width", [None, 1, 16, 10_000])
def test_percentiles_are_exact_at_any_band_width(spark, band_width):
    rng = random.Random(2)
    pairs = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, 0, rng.randint(-200, 200)]))
        for _ in range(600)
    ]
    pairs += [("only nulls", None), ("single", 4)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key in {key for key, _ in pairs}:
        values = [value for row_key, value in pairs if row_key == key]
        non_null_values = sorted(value for value in values if value is not None)
        ranks = [
            math.ceil(percentile * len(non_null_values) / 100)
            for percentile in percentiles.values()
        ]
        expected.append(
            (
                key,
                len(values),
                *(
                    non_null_values[rank - 1] if non_null_values else None
                    for rank in ranks
                ),
            )
        )

    df = create_df(spark, "id string, value int", pairs)
    summary_df = summarise_with_percentiles(
        df, ["id"], "value", percentiles, {"n": count("*")}, band_width
    )
    assert collect_rows(summary_df) == sort_rows(expected)


def test_shortest_paths_handles_cycles_and_zero_cost_edges(spark):
    rng = random.Random(3)
    costs = {
        (rng.randrange(14), rng.randrange(14)): rng.choice([0, 0, 1, 2, 9])
        for _ in range(45)
    }
    edges = [(*pair, cost) for pair, cost in costs.items()]
    origins = [0, 1, 2, 99]
    paths_df = shortest_paths(
        create_df(spark, "origin int", zip(origins)),
        create_df(spark, "source int, target int, cost bigint", edges),
    )
    assert collect_rows(
        paths_df, "origin", "node", "cost", "hops"
    ) == brute_force.cheapest_paths(origins, edges)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((600, leaf) for leaf in range(500, 560)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = [
        (node, min_node)
        for node, min_node in brute_force.components(edges).items()
        if node != min_node
    ]
    assert collect_rows(
        connected_components(create_df(spark, "node int, other int", edges))
    ) == sorted(expected)


TABLE_DEFINITION = TableDefinition(
    (
        Field("id", "string", required=True, max_length=2),
        Field("units", "int"),
        Field("active", "boolean", required=True, default=True),
    ),
    primary_key=("id",),
)
INPUT_ROWS = [
    ("éé", 1, None),
    ("long", 2**31, False),
    (None, None, True),
    ("b", 1, True),
    ("b", 2, True),
]


def test_conform_applies_defaults_and_reports_all_violations(spark):
    conformed_df = conform(
        create_df(spark, "id string, units bigint, active boolean", INPUT_ROWS),
        TABLE_DEFINITION,
    )
    assert [row.unfit_values for row in conformed_df.collect() if row.unfit_values] == [
        {"units": "2147483648"}
    ]
    assert collect_rows(conformed_df.drop("unfit_values")) == [
        (None, None, True, "id"),
        ("b", 1, True, "primary_key"),
        ("b", 2, True, "primary_key"),
        ("long", None, False, "id,units"),
        ("éé", 1, True, ""),
    ]


def test_violations_are_counted_per_rule_including_zero_counts(spark):
    counts_df = count_violations(
        create_df(spark, "id string, units bigint, active boolean", INPUT_ROWS),
        TABLE_DEFINITION,
    )
    assert collect_rows(counts_df) == [
        ("active", "not_null", 5, 0),
        ("id", "max_length", 5, 1),
        ("id", "not_null", 5, 1),
    ]


def test_only_intermediate_results_can_be_discarded(spark):
    materialised_df = materialise(spark.range(3))
    file = materialised_df.inputFiles()[0]
    with pytest.raises(KeyError):
        discard(spark.read.parquet(file))
    assert folders.exists(spark, file)
    discard(materialised_df)
    assert not folders.exists(spark, file)
