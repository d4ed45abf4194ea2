from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitlake.llm.embedding_dedup import find_near_duplicate_vectors, plan_table_passes
from pitlake.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_e8
from pitlake.llm.queries import lattice_duplicates
from tests.llm.corpus import least_connected
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to exactly the given cosine similarity with the original."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = least_connected(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(NEIGHBOUR_STEPS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T <= 1).all()


@pytest.mark.parametrize("cells", [1e3, 1e7])
def test_lsh_reaches_target_recall_and_multiprobe_needs_fewer_tables(cells):
    rng = np.random.default_rng(2)
    hash_family = LatticeHash.with_cells(cells, seed=0)
    vectors = normalize_vectors(rng.normal(size=(400, 48)))
    neighbours = rotate_to_cosine(vectors, 0.9, rng)
    is_candidate = np.zeros(400, bool)
    num_tables = hash_family.tables_for(0.9, recall=0.95)
    for table in range(num_tables):
        left_cells = hash_family.cells(vectors, table)
        right_cells = hash_family.cells(neighbours, table)
        is_candidate |= (
            (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1])
        ).any(axis=1)
    assert is_candidate.mean() == pytest.approx(0.95, abs=0.04)
    assert hash_family.tables_for(0.9, recall=0.95, probes=0) > 4 * num_tables


@pytest.mark.parametrize("room, passes", [(0, 48), (256, 48), (3072, 8), (100_000, 1)])
def test_larger_budget_needs_fewer_passes_and_covers_each_table_once(room, passes):
    planned_passes = plan_table_passes(48, room)
    assert len(planned_passes) == passes
    assert [table for tables in planned_passes for table in tables] == list(range(48))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = [
        base * 7,
        rotate_to_cosine(base[:1000], 0.9001, rng),
        rotate_to_cosine(base[1000:], 0.8999, rng),
    ]
    vectors = np.concatenate(vectors).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual_rows = sorted(collect_tuples(lattice_duplicates(spark, str(tmp_path))))
    expected_rows = brute_force_dedup(vectors)
    assert all(
        row in (expected, (row[0], 0, row[0], True))
        for row, expected in zip(actual_rows, expected_rows)
    )
    assert (
        sum(row[1] for row in actual_rows)
        >= 0.97 * sum(expected[1] for expected in expected_rows)
        > 0
    )


def test_dense_clusters_sparse_clusters_and_chains_match_brute_force(at_scale):
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.normal(size=(5, 32)))
    cluster_specs = [
        (0, 200, 1),
        (0, 200, 0.9995),
        (0, 30, 0.901),
        (1, 200, 0.95),
        (1, 50, 0.89),
    ]
    clusters = [
        rotate_to_cosine(centres[[i] * size], cosine, rng)
        for i, size, cosine in cluster_specs
    ]
    chain = [centres[[2]]]
    for _ in range(20):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    vectors = rng.permutation(np.concatenate([*clusters, *chain, centres[3:]]))
    embeddings_df = at_scale.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, block_vectors=32, pass_bytes=1 << 20
    )
    assert sorted(collect_tuples(result_df)) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors_ties_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [0.0, 2.0**700]),
    ]
    rows += [
        (22, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
        (30, [1.0] * 5000),
        (31, [2.0] * 5000),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS cell", "1 AS n_links"
    )
    assert sorted(
        collect_tuples(
            find_near_duplicate_vectors(embeddings_df, threshold=0.8, recall=0.9999)
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
