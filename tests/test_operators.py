"""Test distributed operators against Python references, using low thresholds to cover every path."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from terrace.operators.baskets import Baskets, generate_item_pairs, split_large_baskets
from terrace.operators.components import connected_components
from terrace.operators.edit_distance import edit_distance_join
from terrace.operators.itemsets import frequent_itemsets
from terrace.operators.ordering import OrderedGroups, collapse_runs, with_running_totals
from terrace.operators.pagerank import basket_pagerank
from tests.support import collect_multiset, reference_edit_distance, count_shuffled_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def test_running_totals_span_partitions(frame, draw, many_partitions):
    values = sorted(
        ((draw.choice([5, 5, draw.randint(-9, 9)]), key) for key in range(300))
    )
    df = frame("value int, key int", *draw.sample(values, len(values)))
    totals = with_running_totals(
        df, ["value", "key"], {"n": F.lit(1), "sum": F.col("value")}
    )
    running_sums = accumulate(value for value, _ in values)
    expected = [
        (*row, n, total)
        for n, (row, total) in enumerate(zip(values, running_sums), start=1)
    ]
    assert sorted(totals.collect()) == expected


@pytest.mark.parametrize("largest_whole_group", [10, 1000])
def test_collapses_runs_across_partitions(
    frame, draw, many_partitions, largest_whole_group
):
    series = {
        "restless": draw.choices("ab", k=120),
        "steady": ["a"] * 150 + ["b"] + ["a"] * 60,
        "small": list("aab"),
        "single": ["b"],
    }
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    expected = set()
    for key, values in series.items():
        start = 0
        for run_number, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            ended_at = end if end < len(values) else None
            expected.add((key, start, value, run_number, ended_at, end - start))
            start = end
    unordered_df = frame(
        "key string, at int, value string", *draw.sample(rows, len(rows))
    )
    groups = OrderedGroups.of(unordered_df, ["key"], ["at"], largest_whole_group)
    assert collect_multiset(collapse_runs(groups, "value", "at")) == Counter(expected)


def test_connected_components_on_chain_star_and_ring_graphs(frame, draw):
    nodes = draw.sample(range(-(10**12), 10**12), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    result_df = connected_components(frame("a bigint, b bigint", *edges), "a", "b")
    assert collect_multiset(result_df) == {
        (node, min(component)): 1
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize("largest_block_side", [2, 1000])
def test_edit_distance_join_finds_all_matching_pairs(frame, draw, largest_block_side):
    def generate_word(length: int) -> str:
        return "".join(draw.choices("aç🍞", k=length))

    def add_typos(text: str) -> str:
        for _ in range(draw.randint(1, 3)):
            index = draw.randint(0, len(text))
            text = (
                text[:index]
                + generate_word(draw.randint(0, 1))
                + text[index + draw.randint(0, 1) :]
            )
        return text

    names = {generate_word(draw.randint(0, 7)) for _ in range(60)}
    names |= {f"panela {generate_word(4)} azul" for _ in range(40)}
    queries = {add_typos(name) for name in sorted(names) * 2} | {""}
    result_df = edit_distance_join(
        *(frame("text string", *zip(texts)) for texts in (queries, names)),
        2,
        largest_block_side,
    )
    distances = (
        (q, name, reference_edit_distance(q, name)) for q in queries for name in names
    )
    assert set(collect_multiset(result_df)) == {
        pair for pair in distances if pair[2] <= 2
    }


@pytest.fixture
def baskets(draw) -> list[list[int]]:
    small_baskets = [draw.sample(range(25), draw.randint(1, 4)) for _ in range(150)]
    large_baskets = [draw.sample(range(10, 60), draw.randint(12, 35)) for _ in range(6)]
    return [sorted(basket) for basket in (*small_baskets, *large_baskets, [99])]


@pytest.fixture
def members(frame, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame("basket bigint, item bigint", *rows)


LAYOUTS = {
    "in_place": (100, 63),
    "masks": (5, 63),
    "masks_and_tiles": (5, 4),
    "tiles": (5, 0),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pair_counts_are_exact_across_layouts(members, baskets, layout):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    result_df = Baskets.of(members, *LAYOUTS[layout]).pair_counts(at_least=3)
    assert collect_multiset(result_df) == {
        (*pair, count): 1 for pair, count in pair_counts.items() if count >= 3
    }


@pytest.mark.parametrize("layout", ["in_place", "masks_and_tiles"])
def test_pagerank_and_neighbour_counts_match_reference(members, baskets, layout):
    weights = defaultdict(Counter)
    for a, b in (pair for basket in baskets for pair in permutations(basket, 2)):
        weights[a][b] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[b] * weight / weights[b].total()
                for b, weight in neighbours.items()
            )
            for item, neighbours in weights.items()
        }
    neighbour_counts = Baskets.of(members, *LAYOUTS[layout]).neighbour_counts()
    assert dict(neighbour_counts.collect()) == {a: len(b) for a, b in weights.items()}
    actual = basket_pagerank(members, steps=3, damping=0.85).collect()
    assert {row.item: row.score for row in actual} == pytest.approx(scores, rel=1e-12)


def test_pagerank_avoids_pair_explosion_for_large_basket(spark):
    members = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    scores = basket_pagerank(members, steps=1, damping=0.85).selectExpr(
        "min(score)", "max(score)"
    )
    assert scores.first() == pytest.approx((1e-5, 1e-5))


def test_pagerank_handles_hub_item_in_every_basket(spark):
    members = spark.range(1, 50_000).selectExpr(
        "id AS basket", "explode(array(0, id)) AS item"
    )
    hub = basket_pagerank(members, steps=1, damping=0.85).where("item = 0").first()
    assert hub.score == pytest.approx((0.15 + 0.85 * 49_999) / 50_000)


def test_pagerank_iterations_do_not_reshuffle_memberships(spark):
    pairs = spark.range(10_000).selectExpr(
        "id AS basket", "array(id % 7, 7 + id % 5) AS items"
    )
    members = pairs.selectExpr("basket", "explode(items) AS item")
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: basket_pagerank(members, 10, 0.85).collect()
    )
    assert 0 < shuffled_row_count < 3 * members.count()


def test_large_basket_pair_generation_is_distributed_across_tasks(spark):
    baskets_df = spark.range(1).selectExpr("sequence(1, 2000) AS items")
    pairs = generate_item_pairs(split_large_baskets(baskets_df)).selectExpr(
        "spark_partition_id() AS task"
    )
    pairs_per_task = [count for _, count in pairs.groupBy("task").count().collect()]
    assert (
        sum(pairs_per_task) == 2000 * 1999 / 2
        and max(pairs_per_task) < sum(pairs_per_task) / 3
    )


@pytest.mark.parametrize("small", [256, 3])
def test_frequent_itemsets(frame, draw, small):
    baskets = [sorted(draw.sample(range(11), draw.randint(1, 8))) for _ in range(80)]
    support_counts = Counter(
        s for basket in baskets for n in range(2, 9) for s in combinations(basket, n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_itemsets(
        frame("basket bigint, item bigint", *rows), 6, small
    ).collect()
    assert max(len(items) for items, _ in actual) >= 4
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        (items, n) for items, n in support_counts.items() if n >= 6
    )
