"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by the nearest of a few pivots, and each group is
summarised by its size and radius.  From the summaries alone follows what
score a query's k-th neighbour has at least, and what score a group can offer
at most, so queries go only to the groups that may hold a neighbour.  Groups
are stored in blocks of bounded size, and every pair of a block of queries and
a block of vectors is solved by itself, so a group that holds a third of all
vectors is many small tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.staging import new_work_dir, stage_table

#: Groups at least (their number grows with the square root of the table), and vectors in a block.
PIVOTS, BLOCK = 32, 4096


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def top_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query.

    Components are first turned into the integer part (floor) of ``scale``
    times their value, so scores are exact integers.  ``is_query`` marks the
    queries among the rows.  Returns ``query_id``, ``rank`` (from 1), the id
    column and ``score``; ties go to the smaller id, and a query has fewer rows
    if there are fewer other vectors.  Rows take no part if their id or vector
    is null, if a component is null or not finite, or if they have another
    number of components than most vectors have (at a tie, the larger number).
    """
    work_dir = new_work_dir(vectors.sparkSession, "neighbours")
    values = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(
        F.col(vector_col).cast("array<double>"),
        lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)),
    )
    rows = vectors.filter(usable & F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("bigint").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size, n = lengths.orderBy(F.desc("n"), F.desc("size")).first() or (1, 0)
    rows = rows.filter(F.size("vector") == size)
    n_pivots = max(PIVOTS, math.isqrt(n) // 16)
    pivots = np.array([row.vector for row in rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()]).reshape(-1, size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            apart = np.sqrt(np.maximum(((data**2).sum(1)[:, None] - 2 * data @ pivots.T + (pivots**2).sum(1)), 0))
            nearest = apart.argmin(1)
            packed = pa.array([row.tobytes() for row in data], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed, batch.column(2), pa.array(nearest.astype(np.int32)), pa.array(apart.min(1))],
                ["id", "vector", "is_query", "cell", "apart"],
            )

    grouped = stage_table(
        rows.mapInArrow(assign, "id bigint, vector binary, is_query boolean, cell int, apart double"), f"{work_dir}/grouped"
    )
    # One row per pivot.
    summary = {row.cell: row for row in grouped.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect()}
    cells = np.array(sorted(summary), dtype=np.int64)
    counts = np.array([summary[cell].n for cell in cells], dtype=np.int64)
    radii = np.array([summary[cell].radius for cell in cells]) + 1e-6
    blocks = -(-counts // BLOCK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each block of queries to the blocks of all cells that may hold a neighbour."""
        for batch in batches:
            for queries in batch.column(0):
                data = _matrix(queries.values.field("vector"), size)
                near, reach = data @ pivots[cells].T, np.linalg.norm(data, axis=1)[:, None] * radii
                order = np.argsort(reach - near, axis=1)
                # The cells with the best worst score that together hold k others, and the worst of them.
                held = np.cumsum(counts[order], axis=1) > k
                last = np.where(held.any(1), held.argmax(1), len(cells) - 1)
                worst = np.take_along_axis(near - reach, order, 1)[np.arange(len(data)), last]
                needed = np.flatnonzero((near + reach >= worst[:, None] - 1e-6).any(0) | ~held.any())
                targets = [(int(cells[j]), part) for j in needed for part in range(blocks[j])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([cell for cell, _ in targets], pa.int32()),
                        pa.array([part for _, part in targets], pa.int64()),
                        pa.array([queries.as_py()] * len(targets), batch.schema.field(0).type),
                    ],
                    ["cell", "part", "queries"],
                )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, members in zip(batch.column(0), batch.column(1)):
                wanted = queries.values.field("id").to_numpy()
                ids = members.values.field("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                ids, data = ids[order], _matrix(members.values.field("vector"), size)[order]
                scores = _matrix(queries.values.field("vector"), size) @ data.T
                scores[wanted[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores = np.take_along_axis(scores, best, 1)
                found = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(wanted, found.sum(1))),
                        pa.array(ids[best][found]),
                        pa.array(scores[found].astype(np.int64)),
                    ],
                    ["query_id", "id", "score"],
                )

    pack = F.collect_list(F.struct("id", "vector"))
    per_cell = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells, blocks) for x in pair]), F.col("cell")) if len(cells) else F.lit(1)
    part = F.pmod(F.xxhash64("id"), per_cell).cast("bigint")
    members = grouped.withColumn("part", part).groupBy("cell", "part").agg(pack.alias("members"))
    asked = grouped.filter("is_query").withColumn("part", part).groupBy("cell", "part").agg(pack.alias("queries"))
    queries_type = asked.schema["queries"].dataType.simpleString()
    routed = asked.select("queries").mapInArrow(route, f"cell int, part bigint, queries {queries_type}")
    pairs = routed.join(members, ["cell", "part"]).select("queries", "members")
    found = pairs.mapInArrow(solve, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
