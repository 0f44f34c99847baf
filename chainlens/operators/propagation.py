"""Neighbour-vote label propagation over the address co-occurrence graph.

Labelled addresses start with their true label.  In a round every labelled
address looks at its co-occurrence neighbours (weighted by how often they
share transactions): the vote share is the weight of labelled neighbours
currently predicted illicit over the weight of all neighbours.  A share below
the threshold predicts licit, otherwise illicit; an address without
neighbours is predicted illicit.  All thresholds run side by side as a
column, so one pass per round serves every threshold.

Two equivalent graphs feed the rounds:

* ``pair_graph`` takes an (address, neighbour, n) table;
* ``ledger_graph`` works on the (txid, address, m) ledger grain and never
  lists neighbour pairs.  With N(t) the address rows of transaction t and
  I(t) the rows of labelled addresses predicted illicit in t,

      den(a) = sum over t of m(a, t) * (N(t) - m(a, t))
      num(a) = sum over t of m(a, t) * I(t) - prediction(a) * sum over t of m(a, t)^2

  so a round is two grouped aggregates over the labelled memberships, linear
  in ledger rows however large a transaction is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.joins import bounded_broadcast
from chainlens.session import checkpoint_root

# Thresholds of the vote share: 0.10, 0.15, ..., 0.50.
THRESHOLDS: tuple[float, ...] = tuple(round(0.10 + 0.05 * i, 2) for i in range(9))
STAGNATION_LIMIT = 4


@dataclass
class VoteGraph:
    """Labelled addresses with their denominators, and the vote count of a round.

    ``den`` is (address, illicit, den, self_sq); ``votes`` maps the state
    (threshold, address, ..., prediction) to (threshold, address, num_raw),
    the illicit-predicted weight before removing the address's own share
    prediction * self_sq.
    """

    den: DataFrame
    votes: Callable[[DataFrame], DataFrame]


def pair_graph(neighbours: DataFrame, labelled: DataFrame) -> VoteGraph:
    """Graph of an (address, neighbour, n) table; ``labelled`` is (address, illicit).

    The denominator counts every neighbour, labelled or not.
    """
    checkpoint_root(labelled.sparkSession)
    lab = labelled.select("address")
    den = (labelled.select("address", "illicit")
           .join(neighbours.groupBy("address").agg(F.sum("n").alias("den")), "address", "left")
           .select("address", "illicit", F.coalesce(F.col("den"), F.lit(0)).alias("den"),
                   F.lit(0).cast("bigint").alias("self_sq")))
    edges = (neighbours.join(lab, "address", "left_semi")
             .join(lab.withColumnRenamed("address", "neighbour"), "neighbour", "left_semi")).checkpoint()

    def votes(state: DataFrame) -> DataFrame:
        return (edges.join(state.where(F.col("prediction") == 1)
                           .select("threshold", F.col("address").alias("neighbour")), "neighbour", "inner")
                .groupBy("threshold", "address").agg(F.sum("n").alias("num_raw")))

    return VoteGraph(den, votes)


def ledger_graph(grain: DataFrame, labelled: DataFrame) -> VoteGraph:
    """Graph of the (txid, address, m) grain; ``labelled`` is (address, illicit).

    ``grain`` must hold every address row of each transaction a labelled
    address takes part in.  The memberships of labelled addresses are
    materialised once; each round reads only them.
    """
    checkpoint_root(labelled.sparkSession)
    own = grain.where(F.col("address").isNotNull()).select("txid", "address", "m")
    members = own.join(bounded_broadcast(labelled.select("address")), "address", "left_semi")
    sizes = own.groupBy("txid").agg(F.sum("m").alias("size"))
    members = members.join(sizes, "txid", "inner").checkpoint()
    den = (labelled.select("address", "illicit")
           .join(members.groupBy("address").agg(
               F.sum(F.col("m") * (F.col("size") - F.col("m"))).alias("den"),
               F.sum(F.col("m") * F.col("m")).alias("self_sq")), "address", "left")
           .select("address", "illicit", F.coalesce(F.col("den"), F.lit(0)).alias("den"),
                   F.coalesce(F.col("self_sq"), F.lit(0)).alias("self_sq")))
    members = members.select("txid", "address", "m")

    def votes(state: DataFrame) -> DataFrame:
        illicit_rows = (members.join(state.where(F.col("prediction") == 1).select("threshold", "address"),
                                     "address", "inner")
                        .groupBy("threshold", "txid").agg(F.sum("m").alias("weight")))
        return (members.join(illicit_rows, "txid", "inner")
                .groupBy("threshold", "address").agg(F.sum(F.col("m") * F.col("weight")).alias("num_raw")))

    return VoteGraph(den, votes)


def _initial(den: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    return den.select(grid, "address", "illicit", "den", "self_sq", F.col("illicit").alias("prediction"))


def _next_round(state: DataFrame, graph: VoteGraph) -> DataFrame:
    """Adds ``new`` (the next prediction) to the (threshold, address, ..., prediction) state."""
    joined = state.join(graph.votes(state), ["threshold", "address"], "left")
    num = F.coalesce(F.col("num_raw"), F.lit(0)) - F.col("prediction") * F.col("self_sq")
    share = num.cast("double") / F.col("den").cast("double")
    new = F.when(F.col("den") == 0, 1).when(share < F.col("threshold"), 0).otherwise(1)
    return joined.withColumn("new", new.cast("int")).drop("num_raw")


def propagate_fixed(graph: VoteGraph, rounds: int = 3,
                    thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Exactly ``rounds`` synchronous rounds per threshold: (threshold, address, illicit, prediction)."""
    state = _initial(graph.den, thresholds).checkpoint()
    for _ in range(rounds):
        state = _next_round(state, graph).withColumn("prediction", F.col("new")).drop("new").checkpoint()
    return state.select("threshold", "address", F.col("illicit").cast("int"), F.col("prediction").cast("int"))


def propagate(graph: VoteGraph, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Rounds until convergence, per threshold: (threshold, address, illicit, prediction, rounds).

    A round is applied to a threshold only when it changes something and the
    number of unchanged addresses has repeated its previous value fewer than
    four times; each threshold starts fresh.  A threshold whose predictions and counters
    have all occurred before would go round for ever, and stops there.  Per round only three
    numbers per threshold reach the driver; the state is checkpointed to the shared
    checkpoint folder every round, so lineage stays one round deep.
    """
    state = _initial(graph.den, thresholds).withColumn("rounds", F.lit(0)).checkpoint()
    active = {float(t): True for t in thresholds}
    unchanged_prev = {float(t): 0 for t in thresholds}
    repeats = {float(t): 0 for t in thresholds}
    seen = set()
    while any(active.values()):
        proposal = _next_round(state, graph).checkpoint()
        counts = {float(r["threshold"]): (r["changed"], r["unchanged"], r["state"]) for r in proposal.groupBy("threshold").agg(
            F.count(F.when(F.col("new") != F.col("prediction"), 1)).alias("changed"),
            F.count(F.when(F.col("new") == F.col("prediction"), 1)).alias("unchanged"),
            F.bit_xor(F.xxhash64("address", "prediction")).alias("state")).collect()}
        applied = []
        for t in active:
            if not active[t]:
                continue
            changed, unchanged, digest = counts.get(t, (0, 0, None))
            now = (t, digest, unchanged_prev[t], repeats[t])
            if changed > 0 and repeats[t] < STAGNATION_LIMIT and now not in seen:
                seen.add(now)
                if unchanged_prev[t] == unchanged:
                    repeats[t] += 1
                unchanged_prev[t] = unchanged
                applied.append(t)
            else:
                active[t] = False
        if not applied:
            break
        is_applied = F.col("threshold").isin(applied)
        state = proposal.select(
            "threshold", "address", "illicit", "den", "self_sq",
            F.when(is_applied, F.col("new")).otherwise(F.col("prediction")).alias("prediction"),
            (F.col("rounds") + F.when(is_applied, 1).otherwise(0)).alias("rounds")).checkpoint()
    return state.select("threshold", "address", F.col("illicit").cast("int"), F.col("prediction").cast("int"),
                        F.col("rounds").cast("int"))
