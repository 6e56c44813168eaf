"""Tests that check matching and clustering operators against brute-force pairwise comparison."""

import random
from itertools import combinations, product

from plotmill.operators import components
from plotmill.operators.minhash import find_similar_pairs
from plotmill.operators.near_keys import (
    join_on_signatures,
    find_fuzzy_matches,
    find_nearest_matches,
)
from plotmill.plans.geography import cluster_into_sites
from tests import plain
from tests.support import assert_rows_equal, find_connected_components, create_df


def test_connected_components_of_long_chains_and_star_graphs(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 20)
    rng = random.Random(8)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, *edges[:9], (5, 5), (5, None)]
    )
    labels = dict(components.connected_components(edges_df).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected


def test_site_clustering_handles_dense_points_pole_and_antimeridian(spark):
    rng = random.Random(9)
    degrees_per_metre = 1 / 111_195.08
    coords = [
        (179.9999, 10),
        (-179.9999, 10),
        (0, 89.9999),
        (180, 89.9999),
        (90, 89.999),
    ]
    coords += [
        (
            -110 + rng.uniform(0, 900) * degrees_per_metre,
            40 + rng.uniform(0, 700) * degrees_per_metre,
        )
        for _ in range(200)
    ]
    # Two pairs of dense clusters: one separated by 1 mm less than the distance threshold, the other by 1 mm more.
    for x, gap in ((-100, 49.999), (-101, 50.001)):
        offsets = [0] + [rng.uniform(0.01, 3) for _ in range(100)]
        coords += [
            (x, 35 + north * degrees_per_metre)
            for offset in offsets
            for north in (-offset, gap + offset)
        ]
    points = {f"v{i}": coord for i, coord in enumerate(coords + coords[:20])}
    edges = (
        pair
        for pair in combinations(points, 2)
        if plain.great_circle_metres(*map(points.get, pair)) <= 50
    )

    invalid_rows = [("zero", 0, 0), ("off", 181, 0), ("none", None, None)]
    visits_df = create_df(
        spark,
        "primarykey string, x double, y double",
        [(key, *points[key]) for key in points] + invalid_rows,
    )
    expected = [
        (key, min(site), len(site))
        for key, site in find_connected_components(points, edges).items()
    ]
    assert_rows_equal(cluster_into_sites(visits_df), expected)


def test_fuzzy_matching_finds_all_keys_within_two_edits(spark):
    rng = random.Random(10)

    def add_typos(key: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(key))
            key = (
                key[:position]
                + rng.choice(["", "A", "B", "é"])
                + key[position + rng.randint(0, 1) :]
            )
        return key

    keys = {
        "".join(
            rng.choices(
                "AB🌱", k=rng.choice([1, 2, 3, 5, 11, 12, 13, 22, 40, 63, 65, 90])
            )
        )
        for _ in range(90)
    }
    typos = {add_typos(key) for key in sorted(keys) for _ in range(4)}
    distances = (
        (typo, key, plain.edit_distance(typo, key))
        for typo, key in product(typos, keys)
    )
    expected = [
        (1, f" {typo.lower()}", key, distance)
        for typo, key, distance in distances
        if distance <= 2
    ]
    typos_df = create_df(
        spark,
        "packet_id bigint, typo string",
        [(1, f" {typo.lower()}") for typo in typos] + [(2, "A")],
    )
    candidates_df = create_df(
        spark, "packet_id bigint, candidate string", product([1, 3], keys)
    )
    assert_rows_equal(find_fuzzy_matches(typos_df, candidates_df), expected)


def test_sequential_keys_match_without_join_explosion(spark):
    def build_key_dfs(n_keys):
        keys_df = spark.range(n_keys).selectExpr(
            "1L AS packet_id", "format_string('NV-ELKO-PLOT%05d2021-06-15', id)"
        )
        is_orphan = "pmod(hash(id), 5) = 0"
        orphans_df = keys_df.where(is_orphan)
        parents_df = keys_df.where(f"NOT {is_orphan}")
        return orphans_df.toDF("packet_id", "typo"), parents_df.toDF(
            "packet_id", "candidate"
        )

    small_pair_count, large_pair_count = (
        join_on_signatures(*build_key_dfs(n_keys), 1).count() for n_keys in (2500, 5000)
    )
    assert (
        large_pair_count < 2.5 * small_pair_count
        and large_pair_count < 1000 * 4000 / 40
    )

    typos_df, candidates_df = build_key_dfs(2500)
    all_pairs_df = typos_df.join(candidates_df, "packet_id").selectExpr(
        "*", "levenshtein(typo, candidate) AS distance"
    )
    ranked_df = all_pairs_df.selectExpr(
        "*", "rank() OVER (PARTITION BY typo ORDER BY distance) AS place"
    )
    assert_rows_equal(
        find_nearest_matches(typos_df, candidates_df),
        ranked_df.where("place = 1").drop("place").collect(),
    )


def test_minhash_finds_exact_and_near_duplicates(spark):
    sets = {
        1: range(100),
        2: range(100),
        3: range(100),
        4: range(8, 108),
        5: range(60, 160),
        6: [900],
        7: [900] * 2,
    }
    rows = [
        (key, member, None) for key, members in sets.items() for member in members
    ] + [(8, None, 900)]
    pairs = find_similar_pairs(
        create_df(spark, "key int, p int, q int", rows), "key", ["p", "q"], 0.55
    ).collect()
    assert sorted(pair[:2] for pair in pairs) == [
        *combinations([1, 2, 3, 4], 2),
        (6, 7),
    ]
    for a, b, similarity in pairs:
        assert (
            abs(similarity - len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}))
            < 0.1
        )
