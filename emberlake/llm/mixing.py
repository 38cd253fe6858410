"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to a power and normalised: 1 keeps the natural
shares, 0 makes all sources equal. The power is found by bisection: the smallest one whose
mix repeats no source more often than allowed, or the one that reaches a given entropy.
The weights are then realised: every source gives whole passes over its documents, and for
the rest of its budget the first blocks of a repeatable permutation of its documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import materialize

BLOCKS = 4096


def tempered(shares: dict, power: float) -> dict:
    """Shares to the given power, normalised."""
    raised = {k: v**power for k, v in shares.items() if v > 0}
    total = math.fsum(raised.values())
    return {k: v / total for k, v in raised.items()}


def entropy(weights: dict) -> float:
    return -math.fsum(w * math.log(w) for w in weights.values() if w > 0)


def repeats(shares: dict, weights: dict, budget_share: float | None) -> tuple[dict, float]:
    """Passes over each source, and the budget as a multiple of all tokens.

    Without a given budget it is the smallest one that takes every document once."""
    if budget_share is None:
        budget_share = max(shares[k] / w for k, w in weights.items())
    return {k: w * budget_share / shares[k] for k, w in weights.items()}, budget_share


def mixing_power(shares: dict, most_repeats: float, target_entropy: float | None = None,
                 budget_share: float | None = None) -> float:
    """Bisect the exponent in [0, 1]. Both measures change in one direction with it."""
    def too_flat(power: float) -> bool:
        weights = tempered(shares, power)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        return max(repeats(shares, weights, budget_share)[0].values()) > most_repeats

    if not shares or not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def token_count(text: str) -> Column:
    """Words between white space; 0 for null and blank texts."""
    tidy = F.trim(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"\s+", " "))
    return F.when(tidy == "", 0).otherwise(F.length(tidy) - F.length(F.translate(tidy, " ", "")) + 1).cast("long")


def mixture_plan(documents: DataFrame, budget_share: float | None = None, most_repeats: float = 2.0,
                 target_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """How often each document is taken for a mix of ``budget_share`` times all tokens.

    By default the budget is the smallest that takes every document at least once, and
    no source is repeated more than ``most_repeats`` times.

    Returns one row per input row: ``(doc_id, source, n_tokens, weight, copies, position)``.
    ``weight`` is the target share of the source, ``copies`` the times the document is
    taken (0 when the source's budget ends before it), ``position`` a repeatable random
    order for reading. A source's realised tokens differ from its budget by less than one
    sub-block of the permutation (about a 16-millionth of the source, or one document).

    Source totals and, per source, the totals of ``BLOCKS`` blocks are all that is gathered;
    no source is ever sorted or held in one task.

    Defined cases: a null source is a source of its own; documents without words follow
    the permutation at no cost; repeated rows share their place and are taken alike; an
    empty table gives an empty plan. Other columns are ignored.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("n_tokens"))
    docs = documents.select("doc_id", F.col("source").cast("string").alias("source"), token_count("text").alias("n_tokens"))
    docs = materialize(docs.withColumn("position", place).withColumn("block", F.shiftrightunsigned("position", 52))
                       .withColumn("sub_block", F.shiftrightunsigned("position", 40).bitwiseAND(BLOCKS - 1)), "mixing_tokens")
    totals = {r.source: r.tokens for r in docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).collect()}
    everything = sum(totals.values())
    shares = {k: v / everything for k, v in totals.items() if v}
    power = mixing_power(shares, most_repeats, target_entropy, budget_share)
    weights = tempered(shares, power) if shares else {}
    passes = repeats(shares, weights, budget_share)[0] if shares else {}
    plan = []
    for source, tokens in totals.items():
        times = passes.get(source, 1.0)
        whole = round(times) if abs(times - round(times)) < 1e-9 else math.floor(times)
        plan.append((source, weights.get(source, 0.0), float(whole), max(0.0, (times - whole) * tokens) if tokens else 0.0))
    targets = documents.sparkSession.createDataFrame(plan, "source string, weight double, passes double, rest double")

    # The block in which the rest of a source's budget ends, then the part of that block.
    first = _ending(docs.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "block", targets)
    inside = docs.join(F.broadcast(first), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end_block")))
    rest = first.select(F.col("of").alias("source"), F.col("left").alias("rest"))
    second = _ending(inside.groupBy("source", "sub_block").agg(F.sum("n_tokens").alias("tokens")), "sub_block", rest)
    ends = (targets.join(first, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "left")
            .join(second.drop("left"), F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "weight", "passes", "rest", "end_block", "end_sub_block"))
    before = (F.col("block") < F.col("end_block")) | (
        (F.col("block") == F.col("end_block")) & (F.col("sub_block") < F.col("end_sub_block")))
    extra = F.when(F.col("rest") > 0, F.coalesce(before, F.lit(True)).cast("int")).otherwise(0)
    return (docs.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "n_tokens", "weight", (F.col("passes") + extra).cast("int").alias("copies"), "position"))


def _ending(sums: DataFrame, block: str, budgets: DataFrame) -> DataFrame:
    """For each source, the block in which its budget ends and what is left for it."""
    order = Window.partitionBy("source").orderBy(block)
    run = sums.withColumn("until", F.sum("tokens").over(order))
    budget = budgets.select(F.col("source").alias("of"), "rest")
    reached = run.join(F.broadcast(budget), F.col("source").eqNullSafe(F.col("of"))).where(F.col("until") > F.col("rest"))
    left = (F.col("rest") - F.col("until") + F.col("tokens")).alias("left")
    ends = reached.groupBy("of").agg(F.min(F.struct(F.col(block).alias("end"), left)).alias("x"))
    return ends.select("of", F.col("x.end").alias(f"end_{block}"), "x.left")


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The documents of :func:`mixture_plan`, one row per copy.

    Adds ``copy`` (from 1) and ``position``, a repeatable random reading order in which the
    passes over a source follow each other in different orders. Rows are told apart by id
    and text; columns that are already named ``copy`` or ``position`` are replaced.
    """
    keyed = documents.withColumn("__mix_key", F.xxhash64("doc_id", "text"))
    plan = mixture_plan(keyed.select(F.col("__mix_key").alias("doc_id"), "source", "text"), **settings)
    copies = plan.groupBy(F.col("doc_id").alias("__mix_key")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    taken = keyed.join(copies, "__mix_key").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    kept = [c for c in documents.columns if c not in ("copy", "position")]
    return taken.select(*kept, F.col("__copy").alias("copy"), F.xxhash64("__mix_key", "__copy").alias("position"))
