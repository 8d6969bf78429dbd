"""A naive Bayes classifier of texts into domains, trained and applied with SQL functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import WHITESPACE_PATTERN, row_key
from closebell.sources.scratch import materialize, staged

# The model has a row for each bucket and a number for each domain: at most 64 MB to broadcast.
WORD_BUCKETS = 2**15
MAX_DOMAINS = 256


@dataclass(frozen=True)
class DomainClassifier:
    """The ``domains`` with their log priors, and each word bucket's log likelihood in each."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, column: str) -> "DomainClassifier":
        """Learn from every ``text`` whose domain in that column isn't null.

        Without such rows there is the one domain ``unknown``.
        """
        named = labelled.select(F.col(column).cast("string").alias("domain"), "text")
        words = _explode_word_buckets(named.filter("domain IS NOT NULL"), "domain")
        counted = words.groupBy("domain", "bucket").agg(
            F.count("bucket").alias("words"), F.count_if("opens_text").alias("texts")
        )
        with staged(counted) as (counts, _):
            totals = counts.groupBy("domain").agg(F.sum("words"), F.sum("texts"))
            totals = totals.orderBy("domain").take(MAX_DOMAINS + 1) or [
                ("unknown", 0, 1)
            ]
            if len(totals) > MAX_DOMAINS:
                raise ValueError(f"{column} has more than {MAX_DOMAINS} values.")
            smoothed = [
                (
                    F.zeroifnull(
                        F.sum(F.when(F.col("domain") == domain, F.col("words")))
                    )
                    + 1
                )
                / (word_count + WORD_BUCKETS)
                for domain, word_count, _ in totals
            ]
            table = counts.groupBy("bucket").agg(
                F.array(*map(F.ln, smoothed)).alias("likelihoods")
            )
            domains, _, text_counts = zip(*totals)
            log_priors = tuple(
                math.log(count / sum(text_counts)) for count in text_counts
            )
            return cls(domains, log_priors, materialize(table, "domain-model"))

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Each ``row_key``, its number of ``rows``, and its text's ``n_tokens`` and ``posteriors``.

        Tokens are words between ASCII white space. A text without known words gets the priors.
        """
        numbers = range(len(self.domains))
        words = _explode_word_buckets(
            docs.select(row_key().alias("row_key"), "text"), "row_key.*"
        )
        sums = (
            words.join(F.broadcast(self.likelihoods), "bucket", "left")
            .groupBy("id", "text_hash")
            .agg(
                F.count_if("opens_text").alias("rows"),
                F.count("bucket").alias("words"),
                F.array(*(F.avg(F.col("likelihoods")[n]) for n in numbers)).alias(
                    "means"
                ),
            )
            .withColumn("n_tokens", F.expr("words div rows"))
        )
        # A text's words aren't independent. Counting them in full would make every posterior hard.
        evidence = F.sqrt("n_tokens")
        logits = [
            evidence * F.zeroifnull(F.col("means")[n]) + self.log_priors[n]
            for n in numbers
        ]
        return (
            sums.withColumn("logits", F.array(*logits))
            .withColumn("top", F.array_max("logits"))
            .withColumn(
                "odds", F.transform("logits", lambda logit: F.exp(logit - F.col("top")))
            )
            .withColumn(
                "total",
                F.aggregate("odds", F.lit(0.0), lambda total, odds: total + odds),
            )
            .select(
                F.struct("id", "text_hash").alias("row_key"),
                "rows",
                "n_tokens",
                F.transform("odds", lambda odds: odds / F.col("total")).alias(
                    "posteriors"
                ),
            )
        )


def _explode_word_buckets(rows: DataFrame, carried: str) -> DataFrame:
    """One row for each word's ``bucket``, or one with a null bucket for a text without words."""
    words = F.filter(
        F.split(F.col("text").cast("string"), WHITESPACE_PATTERN),
        lambda word: word != "",
    )
    split = rows.select(carried, words.alias("words"))
    others = split.columns[:-1]
    return split.select(
        *others, F.posexplode_outer("words").alias("place", "word")
    ).select(
        *others,
        (F.zeroifnull("place") == 0).alias("opens_text"),
        F.when(F.col("word").isNotNull(), F.pmod(F.hash("word"), WORD_BUCKETS)).alias(
            "bucket"
        ),
    )
