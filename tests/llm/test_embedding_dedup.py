import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    generate_vectors_at_cosine,
    brute_force_component_ids,
    units,
)
from tests.support import collect_rows
from tillstar.llm.binary_codes import Codes, random_rotation
from tillstar.llm.cliques import NO_CLIQUE, Cliques
from tillstar.llm.embedding_dedup import assign_tiles, embedding_groups


def create_vector_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        2
    )
    return df.selectExpr("*", "1 AS node", "2 AS digest", "3 AS kept", "4 AS vector")


def test_estimates_are_unbiased_and_bounds_hold():
    pair = np.array([[1.0] + [0.0] * 31, [0.9, math.sqrt(0.19)] + [0.0] * 30])
    codes_by_seed = [
        Codes.of(pair @ random_rotation(32, seed), seed) for seed in range(2000)
    ]
    assert np.mean(
        [codes.estimates(codes)[0, 1] for codes in codes_by_seed]
    ) == pytest.approx(0.9, abs=0.004)
    assert (
        0.96
        < np.mean([codes.may_reach(codes, 0.9, 2)[0, 1] for codes in codes_by_seed])
        < 0.995
    )
    assert all(codes.may_reach(codes, 0.9, 4.5)[0, 1] for codes in codes_by_seed)


def test_bounds_prune_nearly_all_unrelated_pairs():
    codes = Codes.of(units(np.random.default_rng(0).normal(size=(1000, 64))), 0)
    assert codes[:500].may_reach(codes[500:], 0.9, 4.5).mean() < 1e-4


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(1000, 64)))
    neighbours = generate_vectors_at_cosine(
        rng, base_vectors, np.repeat([0.900001, 0.899999], 500)[:, None]
    )
    df = create_vector_df(
        spark, enumerate(np.vstack([base_vectors, 7 * neighbours]).tolist())
    )
    link_counts = [
        row.n_links
        for row in embedding_groups(df, cell_size=128).orderBy("vec_id").collect()
    ]
    assert (
        np.mean(link_counts[:500]) >= 0.99
        and max(link_counts) == 1
        and not any(link_counts[500:1000])
    )


def test_tiled_dense_cluster_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    random_vectors = units(rng.normal(size=(400, 48)))
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(random_vectors[:1], 250, axis=0), 0.995
    )
    vectors = np.vstack(
        [
            random_vectors,
            cluster,
            cluster[:20],
            generate_vectors_at_cosine(rng, random_vectors[1:80], 0.98),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = vectors @ vectors.T >= 0.9
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        brute_force_component_ids(ids, adjacency),
    )
    result = embedding_groups(
        create_vector_df(spark, zip(ids, vectors.tolist())), cell_size=48
    )
    assert collect_rows(result) == Counter((*row, row[0] == row[2]) for row in expected)


def test_clique_with_border_points_and_nearby_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    random_vectors = units(rng.normal(size=(200, 48)))
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(random_vectors[:1], 300, axis=0), rng.uniform(0.9, 1, (300, 1))
    )
    nearby_cluster = generate_vectors_at_cosine(
        rng,
        np.repeat(
            generate_vectors_at_cosine(rng, random_vectors[:1], 0.89), 150, axis=0
        ),
        0.99,
    )
    vectors = np.vstack([random_vectors, cluster, cluster[:30], nearby_cluster])
    ids = list(range(len(vectors)))
    adjacency = vectors @ vectors.T >= 0.9
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        brute_force_component_ids(ids, adjacency),
    )
    df = create_vector_df(spark, enumerate(vectors.tolist()))
    result = embedding_groups(df, recall=1 - 1e-7, deviations=6, cell_size=64)
    assert collect_rows(result.drop("kept")) == Counter(expected)


def test_cliques_are_fully_connected_and_exclude_small_clusters():
    rng = np.random.default_rng(3)
    centres = np.repeat(units(rng.normal(size=(2, 3))) * [[1], [-1]], [900, 10], axis=0)
    vectors = generate_vectors_at_cosine(rng, centres, rng.uniform(0.95, 1, (910, 1)))
    cliques = Cliques.among([vectors], 0.9, 300)
    members = vectors[cliques.of(vectors) != NO_CLIQUE]
    assert 400 < len(members) < 900 and 0.9 <= (members @ members.T).min() < 0.905
    assert cliques.of(np.eye(4)).tolist() == [NO_CLIQUE] * 4


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    clique = F.when(F.col("node") < 50, NO_CLIQUE).otherwise(0)
    nodes = (
        spark.range(20_050)
        .toDF("node")
        .withColumns({"clique": clique, "cells": F.lit([7])})
    )
    tile_sizes = assign_tiles(nodes, 100).groupBy("low_strip", "high_strip").count()
    total_rows, max_tile_size = tile_sizes.agg(F.sum("count"), F.max("count")).first()
    # Each clique member is in one tile. The other 50 nodes are replicated to the tiles of all
    # 200 member strips, plus one tile where they are compared with each other.
    assert total_rows == 20_000 + 50 * (200 + 1) and max_tile_size < 200


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(4)
    base_vectors = units(rng.normal(size=(200, 64)))
    vectors = (
        np.vstack([base_vectors, generate_vectors_at_cosine(rng, base_vectors, 0.9)])
        .astype(np.float32)
        .astype(np.float64)
    )
    # Rounding moves each cosine about 1e-8 off the threshold, too little for float32 to resolve.
    is_linked = (units(vectors[:200]) * units(vectors[200:])).sum(axis=1) >= 0.9
    rows = [
        *enumerate(vectors.tolist()),
        (400, [1.0, math.inf]),
        (401, [1.0, math.inf]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    result = embedding_groups(df, recall=1 - 1e-7, deviations=6).orderBy("vec_id")
    assert 50 < is_linked.sum() < 150
    assert [row.n_links for row in result.collect()] == [*is_linked, *is_linked, 0, 0]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-4.0]),
    ]
    duplicate_id_rows = [(24, [5.0]), (24, [5.0]), (None, [2.0]), (None, None)]
    result = embedding_groups(
        create_vector_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, *duplicate_id_rows]
        )
    )
    assert collect_rows(result) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *[
                (20, 1, 20, True),
                (21, 1, 20, False),
                (22, 0, 22, True),
                (23, 0, 23, True),
            ],
            *[
                (24, 2, 24, True),
                (24, 2, 24, True),
                (None, 2, 24, False),
                (None, 0, None, False),
            ],
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_vector_df(spark, [])).count() == 0
