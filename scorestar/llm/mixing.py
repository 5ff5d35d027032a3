"""Mix sources to target weights: budgets flow down a tree of levels, leaves give seeded prefixes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorestar.operators.joins import bounded_broadcast
from scorestar.session import checkpoint_root

ORDER_BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text, as a cheap measure of its tokens; 0 for null and blank texts."""
    words = F.size(F.split(F.trim(text), r"\s+"))
    return F.when(F.coalesce(F.length(F.trim(text)), F.lit(0)) == 0, 0).otherwise(words).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, targets: dict[tuple, float] | None = None,
                 smoothing: float = 0.7, max_epochs: int = 4) -> DataFrame:
    """The leaves (levels, tokens) with the tokens each can give at most, supply, and those it is to give, budget.

    targets maps nodes, each named by the values on its path from the root, to
    their share of their parent's budget.  Siblings without a target share what is left by
    size: tokens to the power `smoothing`.  A target of 0 leaves a whole
    branch out: its supply is null.  A node can give its leaves' tokens max_epochs times at most.
    What it lacks goes to its siblings; only what no sibling can give moves to
    siblings of its ancestors, because a parent's own share is limited by what
    its children can give together.
    """
    targets = targets or {}

    def named(path: tuple) -> Column:
        return reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path)])

    used = reduce(Column.__and__, [~named(path) for path, share in targets.items() if not share], F.lit(True))
    out = leaves.withColumn("supply", F.when(used, F.col("tokens") * F.lit(float(max_epochs))))
    out = out.withColumn("budget", F.least(F.lit(float(budget)), F.coalesce(F.sum("supply").over(Window.partitionBy(F.lit(0))), F.lit(0.0))))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[:depth + 1]
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        target = F.lit(None).cast("double")
        for path, share in targets.items():
            if len(path) == depth + 1:
                target = F.when(named(path), F.lit(float(share))).otherwise(target)
        free = F.when(F.col("_target").isNull() & (F.col("_most") > 0), F.pow("_tokens", F.lit(smoothing)))
        rest = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("_target").over(siblings), F.lit(0.0)))
        nodes = out.groupBy(*node).agg(F.sum("tokens").alias("_tokens"), F.coalesce(F.sum("supply"), F.lit(0.0)).alias("_most"),
                                       F.first("budget").alias("_budget")) \
            .withColumn("_target", target).withColumn("_free", free) \
            .withColumn("_w", F.coalesce("_target", rest * F.try_divide("_free", F.sum("_free").over(siblings)), F.lit(0.0)))
        by_need = siblings.orderBy(F.when(F.col("_w") > 0, F.col("_most") / F.col("_w")).asc_nulls_last(), *node)
        before = by_need.rowsBetween(Window.unboundedPreceding, -1)
        onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level_at = F.try_divide(F.col("_budget") - F.coalesce(F.sum("_most").over(before), F.lit(0.0)),
                                F.sum("_w").over(onward))
        shared = nodes.withColumn("_at", level_at).withColumn("_at", F.max("_at").over(siblings)) \
            .select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(node)],
                    F.coalesce(F.least("_most", F.col("_at") * F.col("_w")), F.lit(0.0)).alias("_given"))
        same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(node)]
        out = out.join(shared, same).select(*levels, "tokens", "supply", F.col("_given").alias("budget"))
    return out


def _cut(measured: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The leaves of `plan` with the epochs they give whole, the cut in the next one, and the tokens spent by then.

    The cut is the first place in the next epoch's order that would exceed the
    budget.  It is found from sums over ranges of the order, so a leaf with
    most documents needs no single task.
    """
    whole = F.when(F.col("supply").isNotNull(), F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(1)))
    plan = plan.select("leaf", "tokens", "supply", "due", "budget", F.coalesce(whole, F.lit(0)).alias("epochs")).checkpoint()
    open_ = plan.where("supply > 0").select("leaf", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest"))
    order = F.xxhash64(F.lit(seed), "epochs", "row")
    placed = measured.join(bounded_broadcast(open_), "leaf").select("leaf", "rest", "tokens", order.alias("order")) \
        .withColumn("bucket", F.shiftright("order", 64 - (ORDER_BUCKETS.bit_length() - 1)))
    sums = placed.groupBy("leaf", "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("leaf").orderBy("bucket")
    last = sums.withColumn("end", F.sum("sum").over(upto)).withColumn("begin", F.col("end") - F.col("sum")) \
        .where("begin <= rest AND end > rest").select("leaf", "bucket", "begin")
    running = F.col("begin") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order"))
    cut = placed.join(bounded_broadcast(last), ["leaf", "bucket"]).withColumn("upto", running).groupBy("leaf").agg(
        F.min(F.when(F.col("upto") > F.col("rest"), F.col("order"))).alias("cut"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.first("begin")).alias("part"))
    return plan.join(cut, "leaf", "left").select(
        "leaf", "tokens", "supply", "due", "epochs", "cut",
        (F.col("epochs") * F.col("tokens") + F.coalesce("part", F.lit(0))).alias("spent")).checkpoint()


def _hand_on(measured: DataFrame, plan: DataFrame, parent: list[str], seed: int) -> DataFrame:
    """`plan` after the leaves below each parent gave what they could not spend to the one with most left to give."""
    below = Window.partitionBy(*[F.col("leaf")[c] for c in parent] or [F.lit(0)])
    room = F.coalesce(F.col("supply") - F.col("spent"), F.lit(0.0))
    plan = plan.withColumns({
        "unspent": F.sum(F.col("due") - F.col("spent")).over(below),
        "takes": F.row_number().over(below.orderBy(room.desc(), "leaf")) == 1}).checkpoint()
    takes = F.col("takes") & (F.col("unspent") >= 1) & (room >= 1)
    more = plan.where(takes).withColumn("budget", F.least("supply", F.col("spent") + F.col("unspent")))
    return plan.where(~takes).drop("unspent", "takes").unionByName(_cut(measured, more, seed))


def mix_sources(docs: DataFrame, levels: dict[str, Column], targets: dict[tuple, float] | None = None,
                share: float = 1.0, smoothing: float = 0.7, max_epochs: int = 4, seed: int = 11) -> DataFrame:
    """The documents with `copies`: how often each enters the mix (0: not at all).

    levels names the tree's levels from the root down, each with its column
    expression; targets are those of `leaf_budgets`.  The mix has `share` times the corpus's tokens.  A leaf reads
    its documents epoch by epoch, each epoch in its own seeded order, until
    the next document would exceed its budget.  What is left then goes to a
    sibling, and what no sibling can spend to the ancestors' siblings.  Equal
    rows share their place.  Null level values are
    values like others; texts without words fill no budget.  Other columns
    keep their values, whatever their names; one named copies is replaced.
    """
    checkpoint_root(docs.sparkSession)
    names = list(levels)
    leaf = F.struct(*[e.alias(n) for n, e in levels.items()]).alias("leaf")
    row = F.xxhash64("doc_id", F.xxhash64("text")).alias("row")
    measured = docs.select(leaf, word_count().alias("tokens"), row).checkpoint()
    leaves = measured.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens").checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, share * total, targets, smoothing, max_epochs) \
        .select(F.struct(*names).alias("leaf"), "tokens", "supply", "budget", F.col("budget").alias("due"))
    plan = _cut(measured, plan, seed)
    for depth in reversed(range(len(names))):
        plan = _hand_on(measured, plan, names[:depth], seed)
    copies = F.col("epochs") + F.coalesce(F.xxhash64(F.lit(seed), "epochs", "row") < F.col("cut"), F.lit(False)).cast("long")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"]
    return docs.select(F.struct("*").alias("doc"), leaf, row) \
        .join(bounded_broadcast(plan.select("leaf", "epochs", "cut")), "leaf").select(*kept, copies.cast("int").alias("copies"))
