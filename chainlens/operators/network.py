"""Address co-occurrence: distinct counterparties and the neighbour table.

Both work on the (txid, address) grain, never on raw rows.

Distinct counterparties are counted without listing every pair of a
transaction.  For an address a and the transactions T(a) it takes part in,

    |union of S(t) over T(a)| = sum of |S(t)| over T(a)
                                - sum over b of (c(a, b) - 1) for c(a, b) >= 2

where S(t) is the address set of t (the address-less rows count as one
member) and c(a, b) the number of transactions of a that b is in.  The first
term comes from per-transaction set sizes.  The address itself and the
address-less member repeat as often as there are transactions with them.  Of the
others only addresses in two or more transactions can repeat.

Few of them are in many transactions; these are paired with all they meet.  Two
others that repeat are found the other way round: each lists the pairs of its
few transactions, and the two have such a pair in common once for c(a, b) = 2,
three times for 3, c (c - 1) / 2 times in general.  So a payout to hundreds of
addresses does not pair them all with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.joins import bounded_broadcast
from chainlens.session import written

_SIDE_FLAGS = (("", None), ("_sender", "has_in"), ("_receiver", "has_out"))
# An address in more transactions is paired with all it meets.
OFTEN = 16


def _restrict(grain: DataFrame, targets: DataFrame | None) -> DataFrame:
    own = grain.where(F.col("address").isNotNull())
    if targets is None:
        return own
    return own.join(bounded_broadcast(targets.select("address")), "address", "left_semi")


def _with_set_sizes(grain: DataFrame) -> DataFrame:
    """Grain rows with a number for their transaction, the address-set sizes of it and whether these
    count an address-less member."""
    w = Window.partitionBy("txid")
    sizes = []
    for s, flag in _SIDE_FLAGS:
        sel = F.lit(True) if flag is None else (F.col(flag) == 1)
        unknown = F.max((F.col("address").isNull() & sel).cast("int")).over(w)
        sizes += [(F.count(F.when(sel, F.col("address"))).over(w) + unknown).alias(f"_size{s}"),
                  unknown.alias(f"_unknown{s}")]
    # Numbered after the rows of a transaction have met, so its number is that of its first row.
    return (grain.select("txid", "address", "has_in", "has_out", *sizes)
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("txid", F.min("_row").over(w)).drop("_row"))


def repeated_pairs(own: DataFrame, rows: DataFrame, once: bool) -> DataFrame:
    """(a, b, c, c_sender, c_receiver): members of ``own`` and ``rows`` that share two or more
    transactions, and how many. ``once``: only with the smaller number as ``a``."""
    left, right = (side.where(F.col("member").isNotNull()).select(
        "txid", F.col("member").alias(x), F.col("has_in").alias(f"{x}_in"), F.col("has_out").alias(f"{x}_out"))
        for x, side in (("a", own), ("b", rows)))
    each = F.col("a") < F.col("b") if once else F.col("a") != F.col("b")
    return left.join(right, "txid", "inner").where(each).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.col("a_in") * F.col("b_in")).alias("c_sender"),
        F.sum(F.col("a_out") * F.col("b_out")).alias("c_receiver")).where(F.col("c") >= 2)


def repeats_of_seldom(rows: DataFrame) -> DataFrame:
    """(member, r, r_sender, r_receiver): how often a member of ``rows`` meets another one again, for each
    two that share two or more transactions. ``rows`` are of members in few transactions only."""
    visits = rows.groupBy("member").agg(F.array_sort(F.collect_list(F.struct("txid", "has_in", "has_out"))).alias("_all"))
    # Each two transactions of a member, in order.
    twice = (visits.select("member", "_all", F.posexplode("_all").alias("_at", "_x"))
             .select("member", "_x", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("_y"))
             .select("member", F.col("_x.txid").alias("_first"), F.col("_y.txid").alias("_second"),
                     (F.col("_x.has_in") * F.col("_y.has_in")).alias("in"),
                     (F.col("_x.has_out") * F.col("_y.has_out")).alias("out")))
    before = (Window.partitionBy("_first", "_second").orderBy("member")
              .rowsBetween(Window.unboundedPreceding, -1))
    pairs = (twice.withColumn("_others", F.collect_list(F.struct("member", "in", "out")).over(before))
             .select("member", "in", "out", F.explode("_others").alias("_b")))
    common = pairs.groupBy(F.col("member").alias("a"), F.col("_b.member").alias("b")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("in") * F.col("_b.in")).alias("_n_sender"),
        F.sum(F.col("out") * F.col("_b.out")).alias("_n_receiver"))
    # c (c - 1) / 2 = n, solved for c - 1.
    return common.select(F.explode(F.array("a", "b")).alias("member"), *[
        F.round((F.sqrt(1 + 8 * F.col(f"_n{s}")) - 1) / 2).cast("bigint").alias(f"r{s}") for s, _ in _SIDE_FLAGS])


def counterparty_counts(grain: DataFrame, targets: DataFrame | None = None,
                        exclude_self: bool = False, often: int = OFTEN) -> DataFrame:
    """Distinct addresses met in an address's transactions, per side variant.

    For ``_sender`` the input addresses of the transactions where it sends,
    for ``_receiver`` the output addresses where it receives, for no suffix all
    addresses of all its transactions.  The address itself counts unless
    ``exclude_self``, and any address-less row among them adds one.  Null for a
    variant without rows.  With ``targets`` only those addresses are counted.

    Addresses in more than ``often`` transactions are paired with all they meet;
    the result is the same for any value.
    """
    # Several passes read these tables, and a repeated task must not number them in another way.
    rows = written(_with_set_sizes(grain), "transaction_members", "zstd")
    # Each set holds the address itself, so of the sum of sizes all but one of its own entries are
    # repeats; so are all but one of the address-less members.
    alone = []
    for s, flag in _SIDE_FLAGS:
        sel = F.lit(True) if flag is None else (F.col(flag) == 1)
        own_repeats = F.count(F.when(sel, 1)) - 1
        unknown_repeats = F.greatest(F.sum(F.when(sel, F.col(f"_unknown{s}"))) - 1, F.lit(0))
        alone.append((F.sum(F.when(sel, F.col(f"_size{s}"))) - own_repeats - unknown_repeats).alias(f"_alone{s}"))
    # Numbers below 0 are for addresses in many transactions.
    number = F.monotonically_increasing_id()
    members = written(rows.where(F.col("address").isNotNull()).groupBy("address")
                      .agg(F.count(F.lit(1)).alias("_n"), *alone)
                      .withColumn("member", F.when(F.col("_n") > often, -1 - number).otherwise(number)),
                      "members", "zstd")
    met = written(rows.select("txid", "address", "has_in", "has_out")
                  .join(members.where(F.col("_n") >= 2).select("address", "member"), "address")
                  .drop("address"), "repeated_members")
    sums = _restrict(members, targets)
    many, few = met.where(F.col("member") < 0), met.where(F.col("member") >= 0)
    if targets is None:
        # A pair repeats as often for one as for the other, so it is counted once, for both.
        shared, of = repeated_pairs(many, met, True), F.explode(F.array("a", "b"))
    else:
        own = bounded_broadcast(sums.select("member"))
        shared = repeated_pairs(many.join(own, "member", "left_semi"), met, False).unionByName(
            repeated_pairs(few.join(own, "member", "left_semi"), many, False))
        of = F.col("a")
    repeats = (shared.select(of.alias("member"), *[F.greatest(F.col(f"c{s}") - 1, F.lit(0)).alias(f"r{s}")
                                                   for s, _ in _SIDE_FLAGS])
               .unionByName(repeats_of_seldom(few))
               .groupBy("member").agg(*[F.sum(f"r{s}").alias(f"_rep{s}") for s, _ in _SIDE_FLAGS]))
    counts = sums.join(repeats, "member", "left")
    return counts.select(
        "address",
        *[(F.col(f"_alone{s}") - F.coalesce(F.col(f"_rep{s}"), F.lit(0)) - F.lit(1 if exclude_self else 0))
          .cast("bigint").alias(f"count_addresses{s}") for s, _ in _SIDE_FLAGS])


def neighbour_table(grain: DataFrame, targets: DataFrame) -> DataFrame:
    """(address, neighbour, n): co-occurrence of each target with every other address.

    n = sum over transactions of m(a, t) * m(b, t), where m counts the rows of
    an address in a transaction over both sides.  Only target rows form the
    left side, so the pairs emitted are the output itself.
    """
    own = grain.where(F.col("address").isNotNull())
    left = _restrict(grain, targets).select("txid", F.col("address").alias("a"), F.col("m").alias("m_a"))
    right = own.select("txid", F.col("address").alias("b"), F.col("m").alias("m_b"))
    pairs = left.join(right, "txid", "inner").where(F.col("a") != F.col("b"))
    return (pairs.groupBy("a", "b").agg(F.sum(F.col("m_a") * F.col("m_b")).cast("bigint").alias("n"))
            .select(F.col("a").alias("address"), F.col("b").alias("neighbour"), "n"))
