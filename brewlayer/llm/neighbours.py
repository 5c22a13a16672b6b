"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one leaf.  A
query walks the tree best bin first: a priority queue holds the branches seen so far,
and the closest one is opened next, leaf after leaf.  How many leaves a query visits is
calibrated: queries drawn from the table are also compared with all rows, and visits
widen until the wanted share of true neighbours is found.  Answers come from the visited
leaves only.

Leaves that lie close together stand on one shelf, which is one group of work.  A query goes
to each shelf once, with the leaves it visits there, and brings back its best rows of them all.

Largest inner product becomes smallest distance by one more coordinate that gives all
stored vectors the same length.  Scores are always inner products of the original vectors.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage
from .workers import ready_workers

SAMPLE = 20_000  # vectors that the tree is fitted on, at most
BRANCHES = 8
SHELF_ROWS = 80_000  # that are compared in one group of work
SHELF_QUERIES = 80_000  # that ask there; more are dealt out to several groups
AT_ONCE = 4096  # queries whose matches on a shelf are held together
TWIN = ("twin_a", "twin_b")  # 128-bit identity of a vector's content


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, v, twin_a, twin_b) of the vectors that can be compared.

    Null and zero vectors, those holding null or non-finite components, and those of
    another length than most have no neighbours and are none.
    """
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
             .where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))
    sizes = found.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    found = found.where(F.size("v") == (sizes["size"] if sizes else 0))
    same_zero = F.transform(v, lambda x: x + F.lit(0.0))  # -0.0 and 0.0 are one value
    return found.withColumns({TWIN[0]: F.xxhash64(same_zero), TWIN[1]: F.xxhash64(F.lit(1), same_zero)})


@dataclass
class Tree:
    """``children[node]`` are a node's branches; nodes without any are leaves."""

    centres: np.ndarray
    children: list[list[int]]
    longest: float  # norm that stored vectors are filled up to
    filed: dict[int, int] = field(default_factory=dict)  # rows under each leaf

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each stored vector is filed under: the nearest branch at every level."""
        points, at = self.lifted(vectors), np.zeros(len(vectors), dtype=np.int64)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            rows = np.flatnonzero(at == node)
            if self.children[node] and len(rows):
                at[rows] = np.array(self.children[node])[nearest(points[rows], self.centres[self.children[node]])]
                open_nodes += self.children[node]
        return at

    def best_leaves(self, query: np.ndarray, most: int, rows: int = 0) -> list[int]:
        """``most`` leaves, best bin first, and more until they hold ``rows`` rows; fewer if there are no more."""
        # Only the direction of a query matters; scaled like the stored vectors it lies among them.
        query = np.asarray(query, dtype=float)
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < most or held < rows):
            _, node = heapq.heappop(queue)
            branches = self.children[node]
            if not branches:
                found.append(node)
                held += self.filed.get(node, 0)
                continue
            gaps = ((self.centres[branches] - point) ** 2).sum(axis=1)
            for gap, branch in zip(gaps.tolist(), branches):
                heapq.heappush(queue, (gap, branch))
        return found


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def grow_tree(sample: np.ndarray, longest: float, leaf_rows: int, rounds: int = 8) -> Tree:
    """Split the sample by k-means until a node holds at most ``leaf_rows`` of its rows."""
    tree = Tree(np.zeros((0, 0)), [[]], longest)
    points, centres, random = tree.lifted(sample), [np.zeros(sample.shape[1] + 1)], np.random.default_rng(11)
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= leaf_rows:
            continue
        own = points[rows]
        middle = own[random.choice(len(own), min(BRANCHES, len(own)), replace=False)]
        for _ in range(rounds):
            side = nearest(own, middle)
            middle = np.stack([own[side == k].mean(axis=0) for k in np.unique(side)])
        side = nearest(own, middle)
        if len(np.unique(side)) < 2:
            continue  # all alike
        for k in np.unique(side):
            tree.children[node].append(len(centres))
            tree.children.append([])
            todo.append((len(centres), rows[side == k]))
            centres.append(middle[k])
    tree.centres = np.stack(centres)
    return tree


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def top_matches(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray | None = None):
    """Positions of queries, ids and scores of the ``k`` best ids for each query, or more where many score alike.

    Scores under a query's floor are left out; where few reach it, all of these may be given.
    """
    found = []
    for start in range(0, len(queries), 256):
        own = queries[start : start + 256]
        rough = own @ vectors.T
        # A product of matrices may round equal vectors differently: allow for it, then score each alike.
        slack = 1e-9 * np.maximum(rough.max(axis=1), -rough.min(axis=1))
        least = np.full(len(rough), -np.inf) if floors is None else floors[start : start + 256]
        near = rough >= (least - slack)[:, None]
        if np.count_nonzero(near) > k * len(rough) and len(vectors) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
            near = rough >= (least - slack)[:, None]
        query, row = np.nonzero(near)
        found.append((start + query, ids[row], (vectors[row] * own[query]).sum(axis=1)))
    return [np.concatenate(part) for part in zip(*found)]


def shelve(filed: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first shelf of each leaf and how many it fills, from the rows under each leaf.

    Neighbouring leaves share a shelf; one that is too large for a shelf has several of its own.
    """
    shelves, shelf, held = {}, 0, 0
    for leaf, rows in sorted(filed.items()):
        if held and held + rows > SHELF_ROWS:
            shelf, held = shelf + 1, 0
        pieces = -(-rows // SHELF_ROWS)
        shelves[leaf] = shelf, pieces
        shelf, held = shelf + pieces - 1, held + rows
    return shelves


def matches_on_shelf(asking: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows among those under the leaves it visits."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(asking) and len(rows):
        rows = rows.sort_by("leaf")
        vectors, ids, floors = matrix(rows["v"]), rows["vec_id"].to_numpy(), asking["floor"].to_numpy()
        leaves, starts = np.unique(rows["leaf"].to_numpy(), return_index=True)
        ends = [*starts[1:], len(rows)]
        for at in range(0, len(asking), AT_ONCE):
            some = asking.slice(at, AT_ONCE)
            queries, visits = matrix(some["v"]), some["leaves"].combine_chunks()
            who, where, own = pc.list_parent_indices(visits).to_numpy(), pc.list_flatten(visits).to_numpy(), []
            for leaf, start, end in zip(leaves, starts, ends):
                here = who[where == leaf]
                if len(here):
                    query, vec_id, score = top_matches(queries[here], ids[start:end], vectors[start:end], k, floors[at + here])
                    own.append((here[query], vec_id, score))
            if own:
                query, vec_id, score = (np.concatenate(part) for part in zip(*own))
                order = np.lexsort((vec_id, -score, query))
                query, vec_id, score = query[order], vec_id[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((at + query[best], vec_id[best], score[best]))
    query, vec_id, score = (np.concatenate(part) for part in zip(*found))
    twins = {name: asking[name].to_numpy()[query] if len(query) else np.zeros(0, np.int64) for name in TWIN}
    return pa.table({**twins, "vec_id": vec_id, "score": score})


def nearest_of_all(stored: DataFrame, own: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(query, leaf) of the true ``k`` nearest other rows for each of a bounded set of queries with ids ``own``."""
    shared = stored.sparkSession.sparkContext.broadcast((own, queries))

    def compare(batches):
        own, queries = shared.value
        for batch in batches:
            if len(batch):
                query, row, score = top_matches(queries, np.arange(len(batch)), np.stack(batch["v"].to_list()), k + 1)
                found = pd.DataFrame({"query": query, "vec_id": batch["vec_id"].to_numpy()[row],
                                      "leaf": batch["leaf"].to_numpy()[row], "score": score})
                yield found[found["vec_id"].to_numpy() != own[query]]

    found = stored.select("vec_id", "leaf", "v").mapInPandas(compare, "query long, vec_id long, leaf long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaf")


def visits_for_recall(tree: Tree, stored: DataFrame, k: int, recall: float, drawn: int) -> int:
    """Leaves a query must visit to find the share ``recall`` of its true neighbours on average."""
    drawn_rows = stored.orderBy("twin_b", "vec_id").limit(drawn).select("vec_id", "v").toArrow()
    own, queries = drawn_rows.column(0).to_numpy(), matrix(drawn_rows.column(1))
    order = [{leaf: i + 1 for i, leaf in enumerate(tree.best_leaves(q, len(tree.children)))} for q in queries]
    needed = [order[row["query"]][row["leaf"]] for row in nearest_of_all(stored, own, queries, k).collect()]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       recall: float = 0.95, calibration_queries: int = 256, sample_rows: int = SAMPLE) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each query row.

    ``is_query`` is a condition on ``vec_id``.  A query is never its own neighbour.  With
    fewer than ``k`` other rows all are returned; an empty table gives no rows.  A row that
    is stored more than once counts once.  The tree is fitted on up to ``sample_rows`` vectors.
    """
    spark = table.sparkSession
    ready_workers(spark)
    usable = stage(usable_vectors(table, key, vector), "vectors")
    # Of equal vectors only the first k + 1 can be among anyone's k nearest, as ties go to smaller ids.
    nth = F.dense_rank().over(Window.partitionBy(*TWIN).orderBy("vec_id"))
    stored = usable.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth").dropDuplicates([*TWIN, "vec_id"])
    stored = stage(stored, "vectors-apart")
    size = stored.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("long")).first()
    if not size["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    drawn = stored.orderBy("twin_a", "vec_id").limit(sample_rows).select("v").toArrow()
    sample = matrix(drawn.column(0))
    # As many leaves as balance the work of choosing them and of reading them.
    leaves = int(np.sqrt(size["n"]) / 2) + 1
    tree = grow_tree(sample, float(np.sqrt(size["long"])), max(2 * len(sample) // leaves, 1))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("long")
    def leaf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(np.stack(vectors.to_list())) if len(vectors) else [], dtype="int64")

    stored = stage(stored.withColumn("leaf", leaf_of("v")), "vectors-filed")
    visits = visits_for_recall(tree, stored, k, recall, calibration_queries)

    tree.filed = {row["leaf"]: row["count"] for row in stored.groupBy("leaf").count().collect()}
    shelves = shelve(tree.filed)
    known = spark.sparkContext.broadcast((tree, sample, tree.leaf_of(sample), shelves))

    @F.pandas_udf("visits array<struct<shelf: int, leaves: array<long>>>, floor double")
    def plan(vectors: pd.Series) -> pd.DataFrame:
        """The leaves to visit by shelf, and a score that k + 1 of their rows reach, so that others needn't leave their task."""
        tree, rows, filed, shelves = known.value
        plans = []
        for v in vectors:
            leaves, by_shelf = tree.best_leaves(v, visits, k + 1), {}
            for leaf in leaves:
                first, pieces = shelves.get(leaf, (0, 0))  # leaves without rows stand nowhere
                for shelf in range(first, first + pieces):
                    by_shelf.setdefault(shelf, []).append(leaf)
            scores = (rows @ v)[np.isin(filed, leaves)]
            plans.append(([{"shelf": shelf, "leaves": own} for shelf, own in by_shelf.items()],
                          np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf))
        return pd.DataFrame(plans, columns=["visits", "floor"])

    @F.pandas_udf("int")
    def shelf_of(leaves: pd.Series, ids: pd.Series) -> pd.Series:
        shelves = known.value[3]
        return pd.Series([first + vec_id % pieces for vec_id, (first, pieces) in zip(ids, map(shelves.get, leaves))], dtype="int32")

    # Equal queries are searched once.  Planning takes longer than its small input suggests, so it is dealt out to all tasks.
    queries = usable.where(is_query)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    apart = queries.select(*TWIN, "v").repartition(tasks, *TWIN).dropDuplicates(list(TWIN))
    plans = stage(apart.withColumn("plan", plan("v")).select(*TWIN, "v", "plan.*"), "plans")
    shares = max(-(-plans.count() // SHELF_QUERIES), 1)
    asked = (plans.select(*TWIN, "v", "floor", F.explode("visits").alias("visit"), F.pmod(TWIN[0], F.lit(shares)).cast("int").alias("share"))
             .select(*TWIN, "v", "floor", "visit.*", "share"))
    filed = (stored.select("vec_id", "v", "leaf", shelf_of("leaf", "vec_id").alias("shelf"))
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    found = (asked.groupBy("shelf", "share").cogroup(filed.groupBy("shelf", "share"))
             .applyInArrow(lambda asking, rows: matches_on_shelf(asking, rows, k + 1), f"{TWIN[0]} long, {TWIN[1]} long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy(*TWIN).orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("best", best).where(F.col("best") <= k + 1).drop("best")

    answers = queries.select(F.col("vec_id").alias("query_id"), *TWIN).distinct().join(found, list(TWIN)).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
