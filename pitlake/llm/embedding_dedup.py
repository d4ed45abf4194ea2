"""Find near-duplicate embeddings with lattice LSH, verifying matches by cosine similarity.

1. Each cell of a fine-grained hash table is split into two *bundles*: the vectors close to the
   cell's leader, and the rest. Most vectors are singletons, while dense clusters of near duplicates
   collapse into a few bundles. A cluster large enough to be detected in a sample is assigned a
   single cell, regardless of its spread.
2. Every vector is indexed by bundle ID in every search table, in its own cell and as a probe in
   neighbouring cells. Bundles that collide become candidate pairs. Only IDs and short sketches are
   shuffled, a few tables per pass, so disk usage does not grow with the number of tables.
3. The angle between two bundles' centres, plus or minus their radii, determines whether all or none
   of their members match. Inconclusive pairs are compared in blocks of bounded size.

Edges (matching pairs) are counted without being materialized, so duplicate groups take linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pitlake.llm.batches import split_batches, with_computed_columns
from pitlake.llm.clusters import find_connected_components, find_local_components
from pitlake.llm.lattice import (
    PROBES,
    SKETCH_WORDS,
    LatticeHash,
    sketch_tolerance,
    sketches,
)
from pitlake.operators.frames import explode_records, union_all
from pitlake.operators.skew import skew_aware_join
from pitlake.session import shuffle_cleanup
from pitlake.sources.workspace import materialize, release, materialize_step

SIMILARITY_THRESHOLD = 0.9
TARGET_RECALL = 0.99
VECTORS_PER_BLOCK = 1024
PASS_BYTES = 64 << 20
# Sampling only detects dense clusters. Every vector is still indexed and every match verified.
CROWD_SAMPLE, _LEAST_CROWD = 2048, 4
_SEARCH_CELLS_PER_VECTOR = 0.25
_BUNDLE_CELLS_PER_VECTOR = 200
# Tolerance in radians for floating-point error in acos.
_ROUNDING_TOLERANCE = 1e-6
_ELEMENTS_PER_CHUNK = 1 << 17
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
_ENTRY_COLUMNS = ["cell", "bundle", *_SKETCH_COLUMNS]
# Bytes per vector in one hash table, and bytes per vector component.
_TABLE_BYTES = 8 * len(_ENTRY_COLUMNS) * (2 + PROBES)
_COMPONENT_BYTES = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_vectors: int = VECTORS_PER_BLOCK,
    seed: int = 0,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Cluster near-duplicate vectors and flag the one to keep in each cluster.

    Returns each ``vec_id`` with its match count (``n_links``), the minimum ID in its connected
    component (``component_id``), and whether that ID is its own (``kept``).

    Two vectors match if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold``; there are no false positives. Pairs exactly at the threshold are found with
    probability ``recall``, closer pairs with higher probability, and exact duplicates always. The
    number of hash tables scales to maintain this. Each search pass shuffles about ``pass_bytes`` or
    the total size of the vectors, whichever is larger. Pass size does not affect the result.

    Null, empty and zero vectors never match, nor do those with null or non-finite elements. Vectors
    may have any dimension but only match others of the same dimension. Rows are deduplicated by ID,
    keeping the minimum embedding. Rows with a null ID and all other columns are ignored. Empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "need a threshold above 0 and up to 1, and a recall between 0 and 1"
        )
    keyed = vectors.select(col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    count, avg_dim = keyed.agg(
        F.count("*"), zeroifnull(avg(array_size("embedding")))
    ).first()
    search = LatticeHash.with_cells(count * _SEARCH_CELLS_PER_VECTOR, 2 * seed)
    fine = LatticeHash.with_cells(count * _BUNDLE_CELLS_PER_VECTOR, 2 * seed + 1)
    bytes_per_vector = max(pass_bytes / max(count, 1), avg_dim * _COMPONENT_BYTES)
    passes = plan_table_passes(search.tables_for(threshold, recall), bytes_per_vector)
    max_angle = math.acos(threshold)

    deduplicated = keyed.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    assign_cells = partial(
        _assign_cells,
        fine=fine,
        crowds=_find_dense_centroids(keyed, threshold),
        threshold=threshold,
    )
    with shuffle_cleanup(vectors.sparkSession):
        with_cells = with_computed_columns(
            deduplicated, assign_cells, "norm double, cell long", "embedding"
        )
        all_vectors, shared = _bundle_vectors(with_cells, core_angle=max_angle / 3)
        members = all_vectors.where("bundle IS NOT NULL")
        candidates = materialize_step(
            _find_candidate_pairs, members, shared, search, passes, max_angle
        )
        pairs = materialize_step(
            _filter_pairs_by_angle,
            candidates,
            shared.unionByName(_build_singleton_bundles(members)),
            max_angle,
        )
        release(shared, candidates)
        unverified_pairs = pairs.where("NOT is_sure")
        verified_counts = materialize(
            _verify_candidate_pairs(unverified_pairs, members, threshold, block_vectors)
        )
    guaranteed_counts = materialize(
        skew_aware_join(
            members.select("vec_id", "bundle"),
            _count_guaranteed_edges(pairs),
            ["bundle"],
        )
    )

    edge_counts = verified_counts.unionByName(guaranteed_counts.drop("bundle"))
    bundle_edges = pairs.where("is_sure").select("one.least_id", "other.least_id")
    components = find_connected_components(
        edge_counts.select("vec_id", "linked_id")
        .union(bundle_edges)
        .toDF("one", "other")
    )
    release(pairs)
    return (
        union_all(
            [
                edge_counts.drop("linked_id"),
                all_vectors.selectExpr("vec_id", "0L AS links"),
            ]
        )
        .groupBy("vec_id")
        .agg(F.sum("links").alias("n_links"))
        .join(components.toDF("vec_id", "component_id"), "vec_id", "left")
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def plan_table_passes(tables: int, bytes_per_vector: float) -> list[range]:
    """Split the hash tables into passes that fit the byte budget, with at least one table each."""
    tables_per_pass = max(int(bytes_per_vector // _TABLE_BYTES), 1)
    return [
        range(tables)[start : start + tables_per_pass]
        for start in range(0, tables, tables_per_pass)
    ]


def _find_dense_centroids(
    vectors: DataFrame, threshold: float
) -> dict[int, list[np.ndarray]]:
    """Return the centroids of dense clusters in a deterministic sample, keyed by dimension."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "embedding").limit(CROWD_SAMPLE).toArrow()
    )
    centroids = {}
    for _, _, unit_vectors in _normalize_embeddings(
        sample["embedding"].combine_chunks()
    ):
        is_unassigned = np.ones(len(unit_vectors), bool)
        for is_near in unit_vectors @ unit_vectors.T >= threshold:
            if np.count_nonzero(is_near & is_unassigned) >= _LEAST_CROWD:
                centroid = unit_vectors[is_near].sum(axis=0)
                centroid /= np.linalg.norm(centroid)
                centroids.setdefault(len(centroid), []).append(centroid)
                is_unassigned &= ~is_near & (unit_vectors @ centroid < threshold)
    return centroids


def _bundle_vectors(
    vectors: DataFrame, core_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their ``bundle``, and bundle summaries for multi-vector cells.

    ``bundle`` is null for vectors that cannot match.
    """
    vectors = materialize(vectors)
    point = struct("embedding", "norm")
    leader_ids = materialize(
        vectors.where("cell IS NOT NULL")
        .groupBy("cell")
        .agg(
            min_by("vec_id", xxhash64("vec_id")).alias("vec_id"),
            F.count("*").alias("crowd"),
        )
        .where("crowd > 1")
        .select("vec_id")
    )
    leader_rows = vectors.join(leader_ids, "vec_id", "semi")
    leaders = materialize(leader_rows.select("cell", point.alias("leader")))
    angle = _angle_between(point, col("leader"))
    members = materialize(
        skew_aware_join(vectors, leaders, ["cell"], "left")
        .withColumns({"angle": zeroifnull(angle), "is_alone": isnull("leader")})
        .withColumn(
            "bundle", col("cell") * 2 + (col("angle") > core_angle).cast("long")
        )
        .drop("leader")
    )
    release(vectors, leader_ids)
    is_singleton = col("size") == 1
    bundles = materialize(
        members.where("NOT is_alone")
        .groupBy("cell", "bundle")
        .agg(
            F.count("*").alias("size"),
            F.min("vec_id").alias("least_id"),
            F.max("angle").alias("radius"),
            first(point).alias("centre"),
        )
        .join(leaders, "cell")
        .withColumn("radius", when(is_singleton, 0.0).otherwise(col("radius")))
        .withColumn(
            "centre", when(is_singleton, col("centre")).otherwise(col("leader"))
        )
        .select("bundle", "size", "least_id", "radius", "centre")
    )
    release(leaders)
    return members, bundles


def _build_singleton_bundles(members: DataFrame) -> DataFrame:
    """Derive bundle summaries for single-vector cells without materializing the vectors again."""
    return members.where("is_alone").selectExpr(
        "bundle",
        "1L AS size",
        "vec_id AS least_id",
        "0D AS radius",
        "struct(embedding, norm) AS centre",
    )


def _find_candidate_pairs(
    members: DataFrame,
    shared: DataFrame,
    search: LatticeHash,
    passes: list[range],
    reach: float,
) -> DataFrame:
    """Return colliding bundle pairs (``low``, ``high``) and self-pairs of multi-vector bundles."""
    collisions = [
        materialize(_find_probe_collisions(members, search, tables, reach))
        for tables in passes
    ]
    return (
        union_all(collisions)
        .distinct()
        .union(shared.where("size > 1").select("bundle", "bundle"))
    )


def _find_probe_collisions(
    members: DataFrame, search: LatticeHash, tables: range, reach: float
) -> DataFrame:
    """Return bundle pairs (``low``, ``high``) where one probes a cell containing the other.

    Pairs are dropped if their sketches differ too much for the maximum match angle, ``reach``.
    """

    def build_entries(probes: int) -> DataFrame:
        hash_batches = partial(
            _build_hash_table_entries, search=search, tables=tables, probes=probes
        )
        schema = ", ".join(f"{name} long" for name in _ENTRY_COLUMNS)
        singleton_entries, shared_entries = (
            members.where(condition)
            .select("bundle", "embedding")
            .mapInArrow(hash_batches, schema)
            for condition in ("is_alone", "NOT is_alone")
        )
        sketch_aggs = (
            min_by(name, xxhash64(*_SKETCH_COLUMNS)).alias(name)
            for name in _SKETCH_COLUMNS
        )
        return singleton_entries.unionByName(
            shared_entries.groupBy("cell", "bundle").agg(*sketch_aggs)
        )

    hamming_distance = reduce(
        add,
        (expr(f"bit_count(host.{name} ^ guest.{name})") for name in _SKETCH_COLUMNS),
    )
    bundle_ids = col("host.bundle"), col("guest.bundle")
    return (
        build_entries(0)
        .alias("host")
        .join(build_entries(PROBES).alias("guest"), "cell")
        .where(
            (bundle_ids[0] != bundle_ids[1])
            & (hamming_distance <= sketch_tolerance(reach))
        )
        .select(least(*bundle_ids).alias("low"), greatest(*bundle_ids).alias("high"))
        .distinct()
    )


def _filter_pairs_by_angle(
    candidates: DataFrame, bundles: DataFrame, reach: float
) -> DataFrame:
    """Keep bundle pairs (``one``, ``other``), including self-pairs, whose members may match.

    ``is_sure`` is true when the angle bounds guarantee that all of their members match.
    """
    bundle_ids = candidates.select(
        explode(array("low", "high")).alias("bundle")
    ).distinct()
    pairs = candidates
    bundles = materialize(bundles.join(bundle_ids, "bundle", "semi"))
    for join_key, side in (("low", "one"), ("high", "other")):
        summaries = bundles.select(
            col("bundle").alias(join_key), struct("*").alias(side)
        )
        pairs = pairs.join(summaries, join_key)
    margin = col("one.radius") + col("other.radius") + _ROUNDING_TOLERANCE
    return (
        pairs.withColumn(
            "angle", _angle_between(col("one.centre"), col("other.centre"))
        )
        .where(col("angle") - margin <= reach)
        .select(
            *(col(side).dropFields("centre").alias(side) for side in ("one", "other")),
            (col("angle") + margin <= reach).alias("is_sure"),
        )
    )


def _count_guaranteed_edges(pairs: DataFrame) -> DataFrame:
    """Return each bundle's guaranteed edges per member (``links``) and its minimum vector ID."""
    is_self_pair = (col("one.bundle") == col("other.bundle")).cast("long")
    sides = [
        {"own": col("one"), "links": col("other.size") - is_self_pair},
        {"own": col("other"), "links": col("one.size") * (1 - is_self_pair)},
    ]
    return (
        pairs.where("is_sure")
        .select(explode_records(sides))
        .groupBy("own.bundle", col("own.least_id").alias("linked_id"))
        .agg(F.sum("links").alias("links"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return the edge count (``links``) and local component ID per block pair and ``vec_id``."""
    bundle_sizes = (
        pairs.select(inline(array("one", "other"))).select("bundle", "size").distinct()
    )
    blocks = (
        skew_aware_join(
            members.select("bundle", "vec_id", "embedding"), bundle_sizes, ["bundle"]
        )
        .groupBy("bundle", pmod(xxhash64("vec_id"), ceil(col("size") / block_size)))
        .agg(collect_list(struct("vec_id", "embedding")))
    )
    for side in ("one", "other"):
        block_ids = explode(
            sequence(lit(0), ceil(col(f"{side}.size") / block_size) - 1)
        )
        pairs = pairs.withColumn(f"{side}_block", block_ids).withColumn(
            side, col(side)["bundle"]
        )
    block_pairs = pairs.where("one != other OR one_block <= other_block")
    for side in ("one", "other"):
        join_keys = [side, f"{side}_block"]
        block_pairs = block_pairs.join(
            blocks.toDF(*join_keys, f"{side}_vectors"), join_keys
        )
    return block_pairs.select("one_vectors", "other_vectors").mapInArrow(
        partial(_compare_blocks, threshold=threshold),
        "vec_id long, linked_id long, links long",
    )


def _angle_between(left: Column, right: Column) -> Column:
    products = zip_with(
        left["embedding"],
        right["embedding"],
        lambda a, b: a / left["norm"] * (b / right["norm"]),
    )
    cosine = aggregate(
        products,
        lit(0.0),
        lambda acc, product: acc + product,
        lambda acc: acc / greatest(F.abs(acc), lit(1.0)),
    )
    return acos(cosine)


def _normalize_embeddings(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, norms and unit vectors of finite, non-zero embeddings, per dimension."""
    dims = embeddings.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        scaled, exponents = _rescale_embeddings(embeddings.take(rows))
        norms = np.linalg.norm(scaled, axis=1)
        if (is_valid := np.isfinite(norms) & (norms > 0)).any():
            unit_vectors = scaled[is_valid] / norms[is_valid, None]
            yield rows[is_valid], np.ldexp(norms, exponents)[is_valid], unit_vectors


def _rescale_embeddings(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Rescale same-dimension vectors exactly by powers of two so that squaring cannot overflow."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(embeddings), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None]), exponents


def _assign_cells(
    embeddings: pa.ListArray,
    fine: LatticeHash,
    crowds: dict[int, list],
    threshold: float,
) -> Iterable[np.ndarray]:
    norm, cell = (
        np.ma.masked_all(len(embeddings), dtype) for dtype in (np.float64, np.int64)
    )
    for rows, norms, unit_vectors in _normalize_embeddings(embeddings):
        # Reserve the lowest bit of the bundle ID to distinguish the cell's two bundles.
        norm[rows], cell[rows] = (
            norms,
            fine.cells(unit_vectors, table=0, probes=0)[:, 0] >> 1,
        )
        if centroids := crowds.get(dim := unit_vectors.shape[1]):
            cosines = unit_vectors @ np.transpose(centroids)
            in_cluster = cosines.max(axis=1) >= threshold
            cell[rows[in_cluster]] = dim * CROWD_SAMPLE + cosines[in_cluster].argmax(
                axis=1
            )
    return norm, cell


def _build_hash_table_entries(
    batches: Iterable[pa.RecordBatch], search: LatticeHash, tables: range, probes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "embedding", _ELEMENTS_PER_CHUNK):
        for rows, _, unit_vectors in _normalize_embeddings(chunk["embedding"]):
            payload_columns = [
                chunk["bundle"].to_numpy()[rows],
                *sketches(unit_vectors, search.seed).T,
            ]
            repeated = [np.repeat(column, 1 + probes) for column in payload_columns]
            for table in tables:
                cells = search.cells(unit_vectors, table, probes).ravel()
                yield pa.record_batch([cells, *repeated], _ENTRY_COLUMNS)


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_pair in zip(*batch.columns):
            left_ids, right_ids = (
                block.values.field("vec_id").to_numpy() for block in block_pair
            )
            left, right = (
                _rescale_embeddings(block.values.field("embedding"))[0]
                for block in block_pair
            )
            squared_norm_products = np.outer(
                (left * left).sum(axis=1), (right * right).sum(axis=1)
            )
            is_match = left @ right.T / np.sqrt(squared_norm_products) >= threshold
            if left_ids.min() == right_ids.min():
                is_match &= left_ids[:, None] < right_ids
            rows, columns = np.nonzero(is_match)
            endpoints = left_ids[rows], right_ids[columns]
            _, edge_counts = np.unique(np.concatenate(endpoints), return_counts=True)
            names = ["vec_id", "linked_id", "links"]
            yield pa.record_batch(
                [*find_local_components(*endpoints), edge_counts], names
            )
