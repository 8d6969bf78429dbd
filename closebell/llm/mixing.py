"""Resampling a corpus so that its domains hold chosen shares of the tokens, with SQL only.

A document belongs to each domain by its posterior, so drawing it adds to several totals at once and
no single rate per domain will do. Instead every document gets its own rate, by projected gradient
descent on the squared gaps between the expected domain totals and their targets. Each step is one
pass over a narrow stored table, from which only the domain totals are collected.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import row_key
from closebell.llm.domains import DomainClassifier
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Mixture:
    """Fitted ``rates``, and by domain the ``target`` tokens and those ``expected`` at these rates."""

    rates: DataFrame
    target: dict[str, float]
    expected: dict[str, float]

    def plan(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, the likeliest ``domain``, its ``posterior``, ``rate`` and ``n_copies``.

        The copies are the rate, rounded up or down by a draw from the id, the text and the seed, so
        a rerun draws the same, and so do repeated rows. Tied domains go to the first by name.
        """
        best = F.array_max("posteriors")
        names = F.array(*map(F.lit, self.target))
        draw = F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) / 2**53
        decisions = self.rates.select(
            F.col("row_key").alias("_row_key"),
            "n_tokens",
            names[F.array_position("posteriors", best) - 1].alias("domain"),
            best.alias("posterior"),
            "rate",
            F.floor(F.col("rate") + draw).alias("n_copies"),
        )
        keyed = docs.drop(*decisions.columns).withColumn("_row_key", row_key())
        return join_lookup(keyed, decisions, ["_row_key"], "inner").drop("_row_key")

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The mixed corpus: each row of :meth:`plan` once for each copy, numbered in ``copy_no``."""
        drawn = self.plan(docs, seed).filter("n_copies > 0")
        return drawn.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "n_copies")))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit rates from 0 to ``max_rate`` that share ``total_tokens`` out by ``weights``.

    By default rates have no upper bound, the corpus keeps its size and all domains weigh the same;
    a domain missing from ``weights`` weighs nothing. Descent ends when the totals are within
    ``tolerance`` of the targets, as a share of all tokens. If the targets can't be met, it ends at
    the least-squares solution and logs a warning. A null or blank text adds to no total and gets
    the rate 0. Repeated rows each count.
    """
    shares = _normalise_weights(classifier.domains, weights)
    start = F.when(F.col("n_tokens") > 0, min(1.0, max_rate)).otherwise(0.0)
    first = classifier.memberships(docs).withColumns(
        {"rate": start, "last_rate": start}
    )
    tokens = F.col("rows") * F.col("n_tokens")
    totals = [
        F.sum(tokens * F.col("rate") * F.col("posteriors")[n])
        for n in range(len(shares))
    ]
    totals.append(F.sum(tokens * F.abs(F.col("rate") - F.col("last_rate"))))
    with ExitStack() as scratch:

        def store(rows: DataFrame) -> tuple[DataFrame, list[float]]:
            """Store a step in place of the one before it."""
            with scratch.pop_all():
                return scratch.enter_context(staged(rows, *map(F.zeroifnull, totals)))

        rates, (*expected, _) = store(first)
        natural = [total / min(1.0, max_rate) for total in expected]
        budget = sum(natural) if total_tokens is None else total_tokens
        target = [share * budget for share in shares]
        run_up, last_loss, moved = 0, math.inf, math.inf
        for _ in range(MAX_ITERATIONS):
            gaps = [have - want for have, want in zip(expected, target)]
            met = sum(map(abs, gaps)) <= tolerance * budget
            if met or moved <= tolerance * budget / 10:
                by_domain = [
                    dict(zip(classifier.domains, sums)) for sums in (target, expected)
                ]
                if not met:
                    log.warning(
                        "The target tokens %s are missed; expect %s", *by_domain
                    )
                return Mixture(materialize(rates, "mixture"), *by_domain)
            # Gaps relative to the natural totals make a whole step safe, whatever the data.
            pulls = [gap / max(total, 1.0) for gap, total in zip(gaps, natural)]
            loss = sum(gap * pull for gap, pull in zip(gaps, pulls))
            run_up, last_loss = (run_up + 1 if loss < last_loss else 1), loss
            momentum = max(run_up - 2, 0) / (run_up + 1)
            stepped = {
                "rate": _projected_gradient_step(pulls, momentum, max_rate),
                "last_rate": F.col("rate"),
            }
            rates, (*expected, moved) = store(rates.withColumns(stepped))
    raise RuntimeError(
        f"The rates still move after {MAX_ITERATIONS} steps; try a larger tolerance."
    )


def _projected_gradient_step(
    pulls: Sequence[float], momentum: float, max_rate: float
) -> Column:
    """A rate moved against its gradient, with momentum, and projected back into its bounds."""
    gradient = sum(F.col("posteriors")[n] * pull for n, pull in enumerate(pulls))
    moved = F.col("rate") - gradient + momentum * (F.col("rate") - F.col("last_rate"))
    highest = F.when(F.col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
    return F.least(F.greatest(moved, F.lit(0.0)), highest)


def _normalise_weights(
    domains: Sequence[str], weights: Mapping[str, float] | None
) -> list[float]:
    weights = dict.fromkeys(domains, 1.0) if weights is None else weights
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"The classifier knows nothing of {', '.join(unknown)}.")
    if min(weights.values(), default=0) < 0 or not sum(weights.values()) > 0:
        raise ValueError("Weights must not be negative, nor all zero.")
    return [weights.get(domain, 0) / sum(weights.values()) for domain in domains]
