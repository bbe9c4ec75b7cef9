"""Test DataFrame operators against brute-force results on the small- and large-table code paths."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.made_up import collect_sorted_rows
from wardbook.operators import near_matches
from wardbook.operators.graphs import resolve_chain_ends, connected_components
from wardbook.operators.lookup import FrequentKeys, lookup
from wardbook.operators.ordering import descending_ranks, number_rows
from wardbook.operators.percentiles import exact_percentiles
from wardbook.operators.pinning import BROADCAST_LIMIT_SETTING, pin
from wardbook.operators.sampling import stratified_sample


@pytest.fixture(params=["small", pytest.param("large", marks=pytest.mark.slow)])
def any_size(request, monkeypatch):
    if request.param == "large":
        request.getfixturevalue("without_broadcast")
        monkeypatch.setattr(near_matches, "FEW_PLACEMENTS", "2")


def create_skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(0, 60_000, numPartitions=12).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (1_000, "_salt")]
)
def test_lookup_matches_plain_join(
    spark, settings, capsys, limit, strategy, how, match_nulls
):
    settings({BROADCAST_LIMIT_SETTING: str(limit)})
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(50).selectExpr(
        "int(nullif(id, 0)) AS key", "id * 2 AS value"
    )
    condition = F.expr("key <=> other" if match_nulls else "key = other")
    expected_df = skewed_df.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    result_df = lookup(skewed_df, lookup_df, "key", how, match_nulls)
    result_df.explain()
    plan = capsys.readouterr().out
    assert strategy in plan and plan.count("Range (0, 60000") == 1
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_salting_splits_hot_keys_and_replicates_only_matching_rows(spark):
    skewed_df = create_skewed_df(spark)
    frequent_keys = FrequentKeys(skewed_df, ["key"])
    salt_counts_df = (
        frequent_keys.with_one_salt(skewed_df).groupBy("key", "_salt").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 60_000 / 10
    assert (
        1_000
        < frequent_keys.with_every_salt(spark.range(1_000).toDF("key")).count()
        < 1_010
    )


def test_only_tables_within_size_limit_are_broadcast(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "10000"})
    assert pin(spark.range(10)).fits_broadcast
    assert not pin(spark.range(1_000)).fits_broadcast
    assert not pin(
        spark.range(10).selectExpr("repeat('x', 2000) AS text")
    ).fits_broadcast
    assert not pin(
        spark.range(10).selectExpr("struct(repeat('x', 2000)) AS nested")
    ).fits_broadcast


def test_row_numbers_are_consecutive_with_duplicate_rows(spark, any_size):
    keys_df = create_skewed_df(spark).select("key")
    numbered_rows = collect_sorted_rows(
        number_rows(keys_df, ["key"], "number", after=100), "number key"
    )
    assert numbered_rows == [
        (101 + index, key) for index, (key,) in enumerate(collect_sorted_rows(keys_df))
    ]


def test_tied_values_share_rank_and_leave_gaps(spark, any_size):
    rng = random.Random(0)
    values = [
        rng.choice([None, 5.0, rng.randrange(-300, 300) / 10]) for _ in range(300)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    ranked_rows = descending_ranks(df, bucket_width=4, place="value").collect()
    assert len(ranked_rows) == len(values)
    for value, rank in ranked_rows:
        greater_values = [
            other for other in values if None not in (value, other) and other > value
        ]
        assert rank == (None if value is None else len(greater_values) + 1)


def test_exact_percentiles_use_nearest_rank(spark, any_size):
    rng = random.Random(0)
    group_sizes = {None: 101, "one": 1, "two": 2, "four": 4, "many": 1_000}
    values = {
        key: sorted(rng.randrange(-60, 60) for _ in range(n))
        for key, n in group_sizes.items()
    }
    rows = [(key, value) for key in group_sizes for value in [*values[key], None]] + [
        ("none", None)
    ]
    percents = (1, 25, 50, 99, 100)
    percentile_specs = {f"p{percent}": ("x", percent) for percent in percents}
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "key string, x int"), "key", percentile_specs, 7
    )
    assert {key: percentiles for key, *percentiles in result_df.collect()} == {
        key: [values[key][math.ceil(percent * n / 100) - 1] for percent in percents]
        for key, n in group_sizes.items()
    }


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, any_size
):
    stratum_expr = (
        "CASE WHEN id < 9000 THEN nullif(id % 2, 0) ELSE int(sqrt(id - 9000)) + 2 END"
    )
    df = spark.range(12_000).selectExpr(
        "id", f"{stratum_expr} AS stratum", "xxhash64(id, 0) AS lot"
    )
    strata = defaultdict(list)
    for row in df.orderBy("lot").collect():
        strata[row.stratum].append(row.id)
    expected = [
        (n, len(ids))
        for ids in strata.values()
        for n in ids[: math.ceil(len(ids) / 50)]
    ]
    sample_df = stratified_sample(df.repartition(7), "stratum", "id", one_in=50)
    assert collect_sorted_rows(sample_df, "id stratum_size") == sorted(expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_near_matches_agree_with_brute_force(spark, any_size, max_edits):
    rng = random.Random(max_edits)
    texts = set()
    for length in (1, 2, 3, 4, 5, 15, 16, 17, 33, 64, *[260] * (max_edits < 3)):
        variants = ["".join(rng.choices("ab病", k=length))]
        for _ in range(4 if length > 100 else 9):
            text = rng.choice(variants)
            for _ in range(rng.randint(1, 2)):
                pos = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = (
                    text[:pos]
                    + rng.choice(["", "a", "c"])
                    + text[pos + rng.randint(0, 1) :]
                )
            variants.append(text)
        texts.update(filter(None, variants))
    texts = rng.sample(sorted(texts), len(texts))
    rows = [(text_id, text, "here") for text_id, text in enumerate(texts)] + [
        (-1, texts[0], "apart")
    ]
    expected_pairs = {
        (higher_id, lower_id)
        for (lower_id, a), (higher_id, b) in combinations(enumerate(texts), 2)
        if abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits
    }

    pinned = pin(spark.createDataFrame(rows, "id long, text string, place string"))
    actual_pairs = set(
        collect_sorted_rows(near_matches.near_match_links(pinned, ["place"], max_edits))
    )

    assert actual_pairs <= expected_pairs
    assert dict(sorted(actual_pairs, reverse=True)) == dict(
        sorted(expected_pairs, reverse=True)
    )
    assert reference_connected_components(
        actual_pairs
    ) == reference_connected_components(expected_pairs)


def test_long_repetitive_strings_are_matched_in_one_pass(spark, monkeypatch):
    original_refine, calls = near_matches._refine, []
    monkeypatch.setattr(
        near_matches, "_refine", lambda *args: calls.append(1) or original_refine(*args)
    )
    texts = [
        "a" * 4_000,
        "a" * 2_000 + "b" + "a" * 1_998,
        "a" * 3_995,
        "ab" * 2_000,
        "ba" * 2_000,
    ]
    pinned = pin(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    assert collect_sorted_rows(near_matches.near_match_links(pinned, [], 2)) == [
        (1, 0),
        (4, 3),
    ]
    assert len(calls) == 1


def test_connected_components_handles_long_chains_and_large_stars(spark, any_size):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(40)),
        (999, 999),
    ]
    edges += [(500, leaf) for leaf in range(200, 400)]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components.rows.collect()) == reference_connected_components(edges)


def test_chains_resolve_to_terminal_id_or_min_id_in_cycle(spark, any_size):
    rng = random.Random(0)
    successors = {n: rng.randrange(1_000, 1_110) for n in range(1_000, 1_100)}
    successors |= {n: n + 1 for n in (*range(70), *range(100, 170))}
    successors |= {170: 140, 300: 301, 301: 300}

    def find_chain_end(node):
        path = []
        while node in successors and node not in path:
            path.append(node)
            node = successors[node]
        return (min(path[path.index(node) :]), True) if node in path else (node, False)

    chain_ends_df = resolve_chain_ends(
        spark.createDataFrame(list(successors.items()), "id long, next long")
    )
    assert collect_sorted_rows(chain_ends_df) == [
        (node, *find_chain_end(node)) for node in sorted(successors)
    ]


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    edges_df = spark.range(100).selectExpr("id", "id + 1")
    connected_components(edges_df).rows.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", capsys.readouterr().out)
