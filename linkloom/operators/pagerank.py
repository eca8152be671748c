"""Unnormalized iterative link rank over an edge table, with one snapshot per round.

For nodes ``V`` (edge sources, or sources and targets), ``r0 = 1.0`` and::

    r_{k+1}(v) = (1 - d) + d * SUM over edges u->v of r_k(u) / outdeg(u)     for v in V

There is no division by the node count. ``outdeg`` counts every edge of a
source, repeats, self-links and edges to targets outside ``V`` included;
shares sent outside ``V`` are lost, and a node without in-links gets ``1 - d``.

Execution plan, chosen to hold at billions of edges:

* The edge table is reduced once to distinct ``(src, dst, w)`` with
  ``w = copies / outdeg(src)`` and written as a table bucketed by ``src``.
* Every round's ranks are written as a snapshot table bucketed by ``id``
  with the same bucket count, so the per-round join of edges and ranks reads
  both sides co-partitioned and shuffles neither.
* New ranks come from one aggregation over the shares plus a zero marker per
  node (partial aggregation before the shuffle), which both sums the shares
  and drops targets outside ``V`` without a second join.
* Snapshots are ordinary Parquet folders under a shared folder (by default
  below ``spark.checkpoint.dir``), so each round cuts the lineage, a failed
  round stops the run, and a new run resumes from the last complete snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.session import checkpoint_root
from linkloom.sources.tables import finished_copy, unused_path

SNAPSHOT_PREFIX = "iter"
RANK_SCHEMA = "id BIGINT, rank DOUBLE"
LINK_SCHEMA = "src BIGINT, dst BIGINT, w DOUBLE"


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read a rank snapshot (explicit schema: an empty snapshot has no data files)."""
    return spark.read.schema(RANK_SCHEMA).parquet(path)


def snapshot_path(run_dir: str, round_no: int) -> str:
    return f"{run_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{round_no:02d}"


def links_path(run_dir: str) -> str:
    return f"{run_dir.rstrip('/')}/links"


def last_complete_round(spark: SparkSession, run_dir: str, max_round: int) -> int | None:
    """The largest round in ``0..max_round`` whose snapshot is complete, or None."""
    for k in range(max_round, -1, -1):
        if finished_copy(spark, snapshot_path(run_dir, k)):
            return k
    return None


@dataclass
class RankRun:
    """Result of a rank run: where its snapshots are and how many rounds ran."""

    spark: SparkSession
    run_dir: str
    rounds: int

    def ranks(self, round_no: int | None = None) -> DataFrame:
        """``id, rank`` of a round (the last round by default)."""
        k = self.rounds if round_no is None else round_no
        return read_ranks(self.spark, finished_copy(self.spark, snapshot_path(self.run_dir, k)))

    def links(self) -> DataFrame:
        """The run's weighted edge table ``src, dst, w``."""
        return self.spark.read.schema(LINK_SCHEMA).parquet(finished_copy(self.spark, links_path(self.run_dir)))


class BucketedTables:
    """Session-catalog registrations of the bucketed tables of one run."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self.prefix = f"linkloom_rank_{uuid.uuid4().hex[:12]}"
        self.names: list[str] = []

    def _name(self, suffix: str) -> str:
        name = f"{self.prefix}_{suffix}"
        self.names.append(name)
        return name

    def write(self, df: DataFrame, path: str, key: str, suffix: str) -> str:
        name = self._name(suffix)
        (df.write.bucketBy(self.buckets, key).sortBy(key)
         .option("path", unused_path(self.spark, path)).saveAsTable(name))
        return name

    def register(self, path: str, columns: str, key: str, suffix: str) -> str:
        name = self._name(suffix)
        self.spark.sql(
            f"CREATE TABLE `{name}` ({columns}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{finished_copy(self.spark, path)}'")
        return name

    def drop(self, name: str) -> None:
        # External tables: dropping the registration leaves the snapshot files in place.
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        if name in self.names:
            self.names.remove(name)

    def drop_all(self) -> None:
        for name in list(self.names):
            self.drop(name)


def weighted_links(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with ``w = copies / outdeg(src)``; ``outdeg`` counts all edges."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    degree = pairs.groupBy(F.col("src").alias("_src")).agg(F.sum("copies").alias("outdeg"))
    return pairs.join(degree, F.col("src") == F.col("_src"), "inner").select(
        "src", "dst", (F.col("copies") / F.col("outdeg")).alias("w"))


def rank_nodes(edges: DataFrame, include_targets: bool = False) -> DataFrame:
    """Node ids ``id``: distinct sources, plus targets when ``include_targets``."""
    nodes = edges.select(F.col("src").alias("id"))
    if include_targets:
        nodes = nodes.unionByName(edges.select(F.col("dst").alias("id")))
    return nodes.distinct()


def rank_round(links: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """One synchronous round: new ``id, rank`` for every id of ``ranks``.

    The merge join keeps both sides in their buckets. A broadcast would bring the
    ranks of every round to the driver.
    """
    shares = links.join(ranks.hint("merge"), F.col("src") == F.col("id"), "inner").select(
        F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("share"), F.lit(False).alias("node"))
    markers = ranks.select("id", F.lit(0.0).alias("share"), F.lit(True).alias("node"))
    summed = shares.unionByName(markers).groupBy("id").agg(
        F.sum("share").alias("received"), F.max("node").alias("node"))
    return summed.where(F.col("node")).select(
        "id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))


def relative_change(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """One row: ``max_change`` = max |curr - prev| / prev over shared ids, ``rank_sum``, ``nodes``."""
    joined = curr.alias("c").join(prev.alias("p").hint("merge"), "id", "inner")
    return joined.agg(
        F.max(F.abs(F.col("c.rank") - F.col("p.rank")) / F.col("p.rank")).alias("max_change"),
        F.sum("c.rank").alias("rank_sum"),
        F.count(F.lit(1)).alias("nodes"))


def default_run_dir(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/linkloom-rank-runs/{uuid.uuid4().hex}"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count of a run: the session's shuffle partition count.

    On a large cluster set ``spark.sql.shuffle.partitions`` (or pass
    ``buckets``) so one bucket of the edge table is roughly 100-200 MB.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def pagerank(edges: DataFrame | None, iterations: int = 10, damping: float = 0.85, *,
             run_dir: str | None = None, include_targets: bool = False,
             initial: DataFrame | None = None, start_round: int = 0,
             tolerance: float | None = None, buckets: int | None = None) -> RankRun:
    """Run rounds ``start_round + 1 .. iterations`` and return the :class:`RankRun`.

    ``edges`` is the ``src, dst`` table (may be None when resuming a run whose
    ``links`` table is complete). ``initial`` optionally gives the ``id, rank``
    table of ``start_round`` (default: every node at 1.0 in round 0). With a
    ``run_dir`` holding complete snapshots, the run resumes from the last one.
    With ``tolerance``, the run stops after the first round whose largest
    relative change is below it.
    """
    spark = (edges if edges is not None else initial).sparkSession
    run_dir = (run_dir or default_run_dir(spark)).rstrip("/")
    n = buckets or default_buckets(spark)
    tables = BucketedTables(spark, n)
    try:
        if finished_copy(spark, links_path(run_dir)):
            links_table = tables.register(links_path(run_dir), LINK_SCHEMA, "src", "links")
        else:
            links_table = tables.write(weighted_links(edges), links_path(run_dir), "src", "links")
        done = last_complete_round(spark, run_dir, iterations)
        if done is None or done < start_round:
            if initial is None:
                initial = rank_nodes(spark.table(links_table), include_targets).select("id", F.lit(1.0).alias("rank"))
            prev_table = tables.write(initial.select("id", "rank"), snapshot_path(run_dir, start_round),
                                      "id", f"r{start_round}")
            done = start_round
        else:
            prev_table = tables.register(snapshot_path(run_dir, done), RANK_SCHEMA, "id", f"r{done}")
        links = spark.table(links_table)
        rounds = done
        if tolerance is not None and done > start_round:
            existing = change_by_round(RankRun(spark, run_dir, done), first_round=start_round + 1)
            for row in sorted(existing.collect(), key=lambda r: r["round"]):
                if row["max_change"] is None or row["max_change"] < tolerance:
                    return RankRun(spark, run_dir, row["round"])
        for k in range(done + 1, iterations + 1):
            prev = spark.table(prev_table)
            nxt = rank_round(links, prev, damping)
            curr_table = tables.write(nxt, snapshot_path(run_dir, k), "id", f"r{k}")
            tables.drop(prev_table)
            prev_table = curr_table
            rounds = k
            if tolerance is not None:
                so_far = RankRun(spark, run_dir, k)
                change = relative_change(so_far.ranks(k - 1), so_far.ranks(k)).first()
                if change["max_change"] is None or change["max_change"] < tolerance:
                    break
        return RankRun(spark, run_dir, rounds)
    finally:
        tables.drop_all()


def change_by_round(run: RankRun, first_round: int = 1) -> DataFrame:
    """Per round ``k = first_round..rounds``: ``round, max_change, rank_sum, nodes`` from the snapshots."""
    parts = [relative_change(run.ranks(k - 1), run.ranks(k)).select(F.lit(k).alias("round"), "*")
             for k in range(first_round, run.rounds + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """The ``src, dst`` edges of an ``id, rank, links`` snapshot."""
    return adjacency.select(F.col("id").alias("src"), F.explode("links").alias("dst"))


def resume_from_adjacency(adjacency: DataFrame, start_round: int, iterations: int = 10,
                          damping: float = 0.85, run_dir: str | None = None) -> RankRun:
    """Continue a run from an ``id, rank, links`` snapshot of round ``start_round``.

    Uses only that snapshot: its link lists give the edges and out-degrees,
    its ranks the starting values.
    """
    return pagerank(adjacency_edges(adjacency), iterations, damping, run_dir=run_dir,
                    initial=adjacency.select("id", "rank"), start_round=start_round)


def rank_contributions(adjacency: DataFrame) -> DataFrame:
    """Shares ``src, dst, share = rank / size(links)`` sent along each listed link."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("share"))


def first_contributions(edges: DataFrame) -> DataFrame:
    """Shares ``src, dst, share`` of the first round, where every source has rank 1: one row per edge."""
    degree = edges.groupBy(F.col("src").alias("_src")).agg(F.count(F.lit(1)).alias("_links"))
    return edges.join(degree, F.col("src") == F.col("_src")).select("src", "dst", (F.lit(1.0) / F.col("_links")).alias("share"))


def rank_step(adjacency: DataFrame, damping: float = 0.85) -> DataFrame:
    """One round on an ``id, rank, links`` snapshot, carrying the link lists forward."""
    received = rank_contributions(adjacency).groupBy(F.col("dst").alias("_dst")).agg(
        F.sum("share").alias("_received"))
    return adjacency.join(received, F.col("id") == F.col("_dst"), "left").select(
        "id",
        (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_received", F.lit(0.0))).alias("rank"),
        "links")
