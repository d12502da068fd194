"""Tests for frequent itemsets, connected components and PageRank against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_query
from tillbook.operators import baskets
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.partners import partner_counts
from tillbook.operators.walk import compute_pagerank
from tillbook.plans import products


def make_baskets(spark, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return baskets.Baskets(
        spark.createDataFrame(rows, "number int, item long"), ["number"], "item"
    )


@pytest.fixture
def contents():
    """Return baskets with duplicate items, single-item baskets and one basket with nearly every item."""
    rng = random.Random(2)
    return [
        *(rng.choices(range(14), k=rng.randint(1, 9)) for _ in range(70)),
        [99],
        [98] * 20,
        list(range(15)),
    ]


@pytest.mark.parametrize("small_basket", [64, 4])
def test_finds_all_frequent_itemsets_with_exact_support(
    spark, monkeypatch, contents, small_basket
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", small_basket)
    deduplicated = [sorted(set(items)) for items in contents]
    support_counts = Counter(
        itemset
        for items in deduplicated
        for size in range(2, 16)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows_equal(
        find_frequent_itemsets(make_baskets(spark, contents), 4), expected
    )


def test_full_catalog_basket_is_counted_without_pair_expansion(spark):
    catalog_baskets = make_baskets(spark, [range(60_000), [1, 2], [1, 2, 3], [2, 3]])
    assert_rows_equal(
        find_frequent_itemsets(catalog_baskets, 3), [([1, 2], 3), ([2, 3], 3)]
    )
    assert_rows_equal(
        compute_pagerank(catalog_baskets).select("partners").distinct(), [(59_999,)]
    )


def test_partner_counts_are_exact_for_many_overlapping_large_baskets(spark):
    items_df = spark.range(30 * 20_000).selectExpr(
        "INT(id % 30) AS number", "id div 30 AS item"
    )
    items_df = items_df.filter("pmod(xxhash64(number, item), 5) = 0")
    basket_masks = np.zeros(20_000, np.int64)
    for basket_id, item in items_df.collect():
        basket_masks[item] |= 1 << basket_id
    expected = [
        (item, int(np.count_nonzero(basket_masks & mask)) - 1)
        for item, mask in enumerate(basket_masks)
        if mask
    ]
    empty_edges_df = spark.createDataFrame([], "item long, partner long")
    assert_rows_equal(
        partner_counts(baskets.Baskets(items_df, ["number"], "item"), empty_edges_df),
        expected,
    )


def assert_matches_reference_pagerank(scores_df, contents):
    items = sorted({item for basket in contents for item in basket})
    item_index = {item: i for i, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for basket in contents:
        for a, b in permutations(set(basket), 2):
            weights[item_index[a], item_index[b]] += 1
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0,
        0.85 * weights / np.maximum(row_sums, 1) + 0.15 / len(items),
        1 / len(items),
    )
    actual = sorted(scores_df.collect())
    assert [row[:2] for row in actual] == list(zip(items, (weights > 0).sum(axis=1)))
    assert [row.score for row in actual] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 256)[0], rel=1e-3
    )
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_pagerank_with_large_baskets(spark, monkeypatch, contents):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 7)
    contents = [*contents[:-1], [1, 50], [50, 51], list(range(10, 30))]
    assert_matches_reference_pagerank(
        compute_pagerank(make_baskets(spark, contents)), contents
    )


def test_pagerank_with_no_edges(spark):
    assert_matches_reference_pagerank(
        compute_pagerank(make_baskets(spark, [[1], [2], [2]])), [[1], [2]]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_product_pull_rank_matches_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, checkouts = run_query(
        data_dir,
        "SELECT list(product_id) FROM purchases GROUP BY client_id, purchase_datetime",
    )
    assert_matches_reference_pagerank(
        products.product_pull_rank(spark, data_dir), [items for (items,) in checkouts]
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    ):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        [-5],
        [-2, -1],
        list(range(600)),
        list(range(1000, 1200)),
    ]
