"""Links between vectors with a cosine of 0.95 or more, found on a flat proximity graph.

Vectors go to several of the nearest cluster centres, so the shards overlap. In
each shard every vector gets edges by robust pruning; the edge lists of a vector
from all its shards are united. Each vector then searches the graph of its
shards greedily from their medoids and, once within range, expands everything
near it. Found pairs are verified in double precision. Recall is audited against
brute force for a number of vectors that have links; if it falls short, the shards overlap
more, and then the search expands more of their graphs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.config import prepare_session
from edgewatch.llm.components import connected, local_components
from edgewatch.llm.storage import sampled, stored
from edgewatch.sources.tables import read_table

SIMILARITY = 0.95
#: Vectors that a shard should hold. Larger shards are searched in blocks of this size.
SHARD_ROWS = 1_000
#: Vectors that the cluster centres are fitted on, and most centres.
SAMPLE_ROWS = 20_000
MAX_CENTRES = 4_096
#: Shards that a vector joins at first.
OVERLAP = 3
DEGREE = 24
ALPHA = 1.2
MEDOIDS = 24
GREEDY_STEPS = 12
#: How far below the threshold the search still expands what it finds.
SLACK = 0.05
#: Vectors with links that the recall is averaged over, and most vectors drawn to find them.
AUDIT_ROWS = 256
AUDIT_DRAWN = 8_192
RECALL = 0.98


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of unit length in double precision; short ones are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means, started from the first ``count`` vectors of the sample."""
    centres = sample[:count].copy()
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(own, kind="stable")
        used, start = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(sample[order], start, axis=0)
        centres[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def robust_prune(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, -1 where there are fewer than DEGREE.

    The nearest candidate becomes a neighbour and strikes out all those that are
    ALPHA times closer to it than to the vector itself; then the next one.
    """
    count = len(vectors)
    distance = np.maximum(2 - 2 * (vectors @ vectors.T), 0).astype(np.float32)
    left = distance.copy()
    np.fill_diagonal(left, np.inf)
    found = np.full((count, DEGREE), -1)
    rows = np.arange(count)
    for step in range(min(DEGREE, count - 1)):
        nearest = left.argmin(axis=1)
        open_ = np.isfinite(left[rows, nearest])
        found[open_, step] = nearest[open_]
        left[rows, nearest] = np.inf
        left[ALPHA**2 * distance[nearest] <= distance] = np.inf
    return found


def medoids(vectors: np.ndarray, count: int) -> np.ndarray:
    """The vector nearest to the mean, then each time the one farthest from those chosen."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return np.array(chosen)


def range_search(
    queries: np.ndarray, nodes: np.ndarray, graph: np.ndarray, similarity: float, slack: float = SLACK
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) within range, as far as the graph leads to them."""
    narrow, wide = queries.astype(np.float32), nodes.astype(np.float32)
    known = np.full((len(queries), len(nodes)), -2, np.float32)
    spent = np.zeros(known.shape, bool)
    start = medoids(wide, MEDOIDS)
    known[:, start] = narrow @ wide[start].T

    def visit(query: np.ndarray, node: np.ndarray) -> None:
        spent[query, node] = True
        near = graph[node]
        new = np.zeros(known.shape, bool)
        new[np.repeat(query, near.shape[1]), np.where(near < 0, node[:, None], near).ravel()] = True
        at, to = np.nonzero(new & (known < -1))
        for part in range(0, len(at), 1 << 17):
            a, b = at[part : part + (1 << 17)], to[part : part + (1 << 17)]
            known[a, b] = np.einsum("nd,nd->n", narrow[a], wide[b])

    every = np.arange(len(queries))
    for _ in range(GREEDY_STEPS):
        visit(every, np.where(spent, -3, known).argmax(axis=1))
    while True:
        query, node = np.nonzero((known >= similarity - slack) & ~spent)
        if not len(query):
            break
        for part in range(0, len(query), 1 << 16):
            visit(query[part : part + (1 << 16)], node[part : part + (1 << 16)])
    query, node = np.nonzero(known >= similarity - 1e-4)
    exact = np.concatenate(
        [np.einsum("nd,nd->n", queries[query[p : p + (1 << 17)]], nodes[node[p : p + (1 << 17)]]) for p in range(0, len(query), 1 << 17)]
        or [np.zeros(0)]
    )
    return query[exact >= similarity], node[exact >= similarity]


def _deal(heads: DataFrame, centres: np.ndarray, overlap: int, width: int) -> DataFrame:
    """Add ``shards``, the nearest centres of each vector in ascending order."""

    def rows(batches):
        for batch in batches:
            near = np.argpartition(-(matrix(batch.column("embedding"), width) @ centres.T), overlap - 1, axis=1)[:, :overlap]
            offsets = np.arange(0, near.size + 1, overlap, dtype=np.int32)
            shards = pa.ListArray.from_arrays(offsets, pa.array(np.sort(near, axis=1).ravel().astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shards"])

    return heads.mapInArrow(rows, f"vec_id long, copies long, embedding {heads.schema['embedding'].dataType.simpleString()}, shards array<long>")


def search_shards(
    heads: DataFrame, centres: np.ndarray, overlap: int, similarity: float, width: int, slack: float = SLACK
) -> DataFrame:
    """Links of distinct vectors: vec_id, links (with copies) and a vector of the same component as ``root``."""
    dealt = stored(_deal(heads, centres, overlap, width), "sharded-vectors")
    placed = dealt.select("*", F.explode("shards").alias("shard"))
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).alias("n_blocks"))
    placed = placed.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")))

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        near = robust_prune(matrix(table["embedding"].combine_chunks(), width))
        offsets = np.concatenate([[0], np.cumsum((near >= 0).sum(axis=1))]).astype(np.int32)
        return pa.table({"vec_id": ids, "near": pa.ListArray.from_arrays(offsets, pa.array(ids[near[near >= 0]]))})

    edges = placed.groupBy("shard", "block").applyInArrow(build, "vec_id long, near array<long>")
    union = edges.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other")
    nodes = placed.join(union, "vec_id").select("*", others)
    # each vector is a node for the queries of every block, and a query among the nodes of every block
    sides = [
        nodes.select("shard", F.col("other").alias("asks"), F.col("block").alias("answers"), F.lit(True).alias("node"), "vec_id", "copies", "embedding", "shards", "near"),
        nodes.select("shard", F.col("block").alias("asks"), F.col("other").alias("answers"), F.lit(False), "vec_id", "copies", "embedding", "shards", F.expr("cast(null as array<long>)")),
    ]

    def search(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        table = table.sort_by("vec_id")
        node, query = table.filter(table["node"]).combine_chunks(), table.filter(pc.invert(table["node"])).combine_chunks()
        ids, asking = node["vec_id"].to_numpy(), query["vec_id"].to_numpy()
        if not len(ids) or not len(asking):
            return pa.table({n: pa.array([], pa.int64()) for n in ("vec_id", "links", "root")})
        sizes = pc.list_value_length(node["near"]).to_numpy()
        near = pc.list_flatten(node["near"]).to_numpy()
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        graph = np.full((len(ids), max(1, int(sizes.max()))), -1)
        graph[np.arange(graph.shape[1]) < sizes[:, None]] = np.where(ids[at] == near, at, -1)
        a, b = range_search(*(matrix(x["embedding"].combine_chunks(), width) for x in (query, node)), graph, similarity, slack)
        a, b = a[asking[a] != ids[b]], b[asking[a] != ids[b]]
        # vectors that meet in several shards are linked in the first of them
        own, other = (pc.list_flatten(x["shards"]).to_numpy().reshape(-1, overlap) for x in (query, node))
        first = np.full(len(a), np.iinfo(np.int64).max)
        for n in range(overlap):
            common = (other[b] == own[a, n, None]).any(axis=1)
            first = np.where(common, np.minimum(first, own[a, n]), first)
        a, b = a[first == shard], b[first == shard]
        links = np.bincount(a, node["copies"].to_numpy()[b], len(asking)).astype(np.int64)
        every = np.union1d(ids, asking)
        root = local_components(len(every), np.searchsorted(every, asking[a]), np.searchsorted(every, ids[b]))
        return pa.table({"vec_id": asking, "links": links, "root": every[root[np.searchsorted(every, asking)]]})

    rows = sides[0].union(sides[1]).groupBy("shard", "asks", "answers")
    return stored(rows.applyInArrow(search, "vec_id long, links long, root long"), "near-vectors")


def audit(heads: DataFrame, found: DataFrame, similarity: float, width: int) -> float:
    """The mean share of its links that was found for a vector, so that large groups count no more than small ones.

    Vectors are drawn until AUDIT_ROWS of them have links, and compared with all
    others. If none of those drawn has a link, nothing is missing.
    """
    shares, linked, drawn, size = 0.0, 0, 0, AUDIT_ROWS
    while linked < AUDIT_ROWS and drawn < AUDIT_DRAWN:
        chosen = sampled(heads, drawn + size, "vec_id").offset(drawn).toArrow()
        if not chosen.num_rows:
            break
        more, count = _found_shares(chosen, heads, found, similarity, width)
        shares, linked, drawn, size = shares + more, linked + count, drawn + size, 2 * size
    return shares / linked if linked else 1.0


def _found_shares(chosen: pa.Table, heads: DataFrame, found: DataFrame, similarity: float, width: int) -> tuple[float, int]:
    """The sum of the shares of links found over the ``chosen`` vectors that have any, and how many these are."""
    queries = matrix(chosen["embedding"].combine_chunks(), width)

    def count(batches):
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            near = queries @ matrix(batch.column("embedding"), width).T >= similarity
            total += near @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([chosen["vec_id"].combine_chunks(), pa.array(total)], ["vec_id", "n"])

    truth = heads.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    own = truth.join(heads.select("vec_id", "copies"), "vec_id").select("vec_id", (F.col("n") - F.col("copies")).alias("n"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    share = F.least("n", F.coalesce("links", F.lit(0))) / F.col("n")
    row = own.where("n > 0").join(links, "vec_id", "left").agg(F.sum(share), F.count("*")).first()
    return row[0] or 0.0, row[1]


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, overlap: int = OVERLAP) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id that links reach) and kept (it is that one).

    ``vectors`` has vec_id and embedding. Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, nor do vectors
    without an id. Equal vectors are copies; one stands for all in the search.
    Vectors of different lengths are compared as if filled up with zeros.
    Other columns are not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    heads = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    heads = heads.groupBy("vec_id").agg(F.max("copies").alias("copies"), F.first("embedding").alias("embedding"))
    heads = stored(heads, "distinct-vectors")
    total, width = heads.agg(F.count("*"), F.max(F.size("embedding"))).first()

    width = width or 1
    sample = matrix(sampled(heads, SAMPLE_ROWS, "vec_id").toArrow()["embedding"].combine_chunks(), width)
    centres = fit_centres(sample, min(len(sample), MAX_CENTRES, 1 + total // SHARD_ROWS)) if total else np.ones((1, width))
    overlap, slack = min(overlap, len(centres)), SLACK
    found = search_shards(heads, centres, overlap, similarity, width)
    while slack < 2 and audit(heads, found, similarity, width) < RECALL:
        if overlap < len(centres):
            overlap = min(2 * overlap, len(centres))
        else:  # every vector is in every shard: expand what lies farther away, in the end everything
            slack *= 4
        found = search_shards(heads, centres, overlap, similarity, width, slack)

    components = connected(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (
        heads.join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("embedding", F.coalesce("component", "vec_id").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    joined = vectors.withColumn("embedding", F.when(usable, F.col("embedding"))).join(known, "embedding", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components over the whole ``embeddings`` table."""
    return link_vectors(read_table(prepare_session(spark), data_dir, "embeddings"))
