"""Masking personal data, and the words that would give it away, with SQL functions only.

Patterns find the protected entities. Masking an address is of little use while the text keeps a
name that only ever appears with it, so the corpus is asked what each word discloses (after Sánchez
and Batet, "C-sanitized", 2016). An entity ``c`` carries the information ``-log P(c)``, and a term
``t`` discloses ``log P(c | t) / P(c)`` of it. A term that discloses too large a share is cut down
to its stem, or removed if the stem would still disclose too much.

By that measure any one-off word discloses all of a one-off entity beside it. So a tie that rests on
few texts is also weighed against chance: the number of equally rare terms that would be tied as
closely if words fell into texts at random. One-off entities are tested alone and pooled by kind,
which finds a name that comes with another address each time.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import content_hash, sparing_disk, text_bytes
from closebell.llm.spans import running_max_end, let, find_match_spans, replace_spans
from closebell.operators.constraints import any_of
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize, staged

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
STEM_LENGTH = 3
REDACTION_SPANS_TYPE = (
    "array<struct<start: int, end: int, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class EntityDetector:
    """Finds one ``kind`` of entity: the matches of a Java ``pattern`` that are ``valid``.

    A text without a match of the cheaper pattern ``hint`` isn't searched.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = ""

    def finds_any(self, text: Column) -> Column:
        """Whether the text holds such an entity."""
        return F.exists(F.regexp_extract_all(text, F.lit(self.pattern), 0), self.valid)

    def spans(self, text: Column) -> Column:
        """The entities of the text, each with its place, its mask and its ``value``."""
        return F.transform(
            F.filter(
                find_match_spans(text, self.pattern),
                lambda match: self.valid(match["value"]),
            ),
            lambda match: F.struct(
                _make_span(
                    match["start"], match["end"], self.kind, F.lit(f"<{self.kind}>")
                ),
                F.concat_ws(":", F.lit(self.kind), F.lower(match["value"])).alias(
                    "value"
                ),
            ),
        )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


# Possessive repeats, and starting only where a run starts, leave the matches as they are but keep
# Java's matcher from quadratic time and from overflowing its stack on very long runs.
DETECTORS = (
    EntityDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityDetector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address, "[0-9]"
    ),
    EntityDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, "[0-9]"),
    EntityDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        "[0-9]",
    ),
)


def sanitise(
    docs: DataFrame,
    detectors: Sequence[EntityDetector] = DETECTORS,
    max_disclosure: float = 0.9,
    sure_support: int = 3,
    max_chance: float = 0.05,
) -> DataFrame:
    """Add ``clean_text``, and the ``spans`` replaced in it, sorted by start.

    Every entity is masked, however rare. In a document that holds it, so is each term that
    discloses at least the share ``max_disclosure`` of its information; such spans have the kind
    ``term``. A tie in ``sure_support`` different texts is taken as it is. One in fewer texts, or to
    a pool, counts if chance would tie at most ``max_chance`` such terms to it. Copies of a text
    with entities count as one piece of evidence and get one result, whatever their ids. Other
    texts, null ones too, stay as they are.
    """
    text = F.make_valid_utf8(text_bytes().cast("string"))
    hinted = any_of(
        F.col("text").rlike(hint) for hint in sorted({kind.hint for kind in detectors})
    )
    holds_entity = any_of(kind.finds_any(F.col("text")) for kind in detectors)
    affected = F.when(hinted, holds_entity).otherwise(False)
    docs = docs.drop("spans", "clean_text").withColumn(
        "text", F.col("text").cast("string")
    )
    marked = docs.filter(affected).withColumn(
        "_content_key", content_hash(text_bytes())
    )
    unmarked = docs.filter(~affected)
    different = marked.groupBy(F.col("_content_key").alias("key")).agg(
        F.first(text).alias("text"), F.count(F.lit(1)).alias("copies")
    )
    found = different.withColumn(
        "entities", F.concat(*(kind.spans(F.col("text")) for kind in detectors))
    )
    with sparing_disk(docs.sparkSession), staged(
        found, F.sum(F.col("copies") - 1)
    ) as stored:
        texts, (surplus_copies,) = stored
        evidence = texts.select("text").unionByName(unmarked.select("text"))
        text_count = docs.count() - (surplus_copies or 0)
        test = DisclosureTest(text_count, max_disclosure, sure_support, max_chance)
        terms = _find_disclosing_terms(texts, evidence, test)
        results = materialize(
            _redact_texts(texts.join(terms, "key", "left")), "sanitised"
        )
    rewritten = join_lookup(marked, results, ["_content_key"], "left").drop(
        "_content_key"
    )
    untouched = unmarked.withColumns(
        {"spans": F.array().cast(REDACTION_SPANS_TYPE), "clean_text": F.col("text")}
    )
    return rewritten.unionByName(untouched.drop("_content_key"))


@dataclass(frozen=True)
class DisclosureTest:
    """Decides from counts of texts, out of ``text_count``, whether a term discloses an entity."""

    text_count: int
    max_disclosure: float
    sure_support: int
    max_chance: float

    def fails(
        self, with_entity: Column, with_term: Column, with_both: Column
    ) -> Column:
        """Whether their pointwise mutual information is too much of the entity's information."""
        information = F.ln(self.text_count / with_entity)
        disclosed = information + F.ln(with_both / with_term)
        return (disclosed > 0) & (disclosed >= self.max_disclosure * information)

    def beats_chance(
        self, share: Column, with_term: Column, with_both: Column, equally_rare: Column
    ) -> Column:
        """Whether hardly any of the ``equally_rare`` terms would meet the entity so often by luck.

        ``share`` is the part of the corpus's terms that lies in the entity's texts.
        """
        apart = with_term - with_both
        ways = (
            _ln_factorial(with_term) - _ln_factorial(with_both) - _ln_factorial(apart)
        )
        return equally_rare * F.exp(ways + with_both * F.ln(share)) <= self.max_chance


def _ln_factorial(n: Column) -> Column:
    """By Gosper's formula, which is close from 0 on."""
    return n * F.ln(F.greatest(n, F.lit(1))) - n + F.ln(math.pi * (2 * n + 1 / 3)) / 2


def _find_disclosing_terms(
    texts: DataFrame, evidence: DataFrame, test: DisclosureTest
) -> DataFrame:
    """For each text that has any, the spans of the ``terms`` that disclose one of its entities."""
    mentions = materialize(_build_entity_mentions(texts), "sanitised")
    together = texts.select("key", F.explode(_distinct_terms()).alias("term")).join(
        mentions, "key"
    )
    pairs = together.groupBy(
        "entity", "pooled", "with_entity", "entity_terms", "term"
    ).agg(F.count("key").alias("with_both"))
    verdicts = materialize(
        _filter_disclosing_pairs(pairs, _compute_document_frequencies(evidence), test),
        "sanitised",
    )
    risky = (
        join_lookup(together, verdicts, ["entity", "term"], "inner")
        .groupBy("key", "term")
        .agg(F.bool_and("stem_is_safe").alias("stem_is_safe"))
    )
    disclosed = join_lookup(
        mentions, verdicts.select("entity").distinct(), ["entity"], "left_semi"
    )
    in_question = texts.select("key", "text").join(disclosed, "key", "left_semi")
    words = in_question.select(
        "key", F.inline(find_match_spans(F.col("text"), TERM_PATTERN))
    )
    places = words.groupBy("key", F.lower("value").alias("term")).agg(
        F.collect_list(F.struct("start", "end")).alias("places")
    )
    places = materialize(places, "sanitised")
    shown = F.when(F.col("stem_is_safe"), F.concat(_stem(), F.lit("…"))).otherwise(
        f"<{TERM_KIND}>"
    )
    return (
        risky.join(places, ["key", "term"])
        .select("key", shown.alias("shown"), F.inline("places"))
        .groupBy("key")
        .agg(
            F.collect_list(
                _make_span(F.col("start"), F.col("end"), TERM_KIND, F.col("shown"))
            )
        )
        .toDF("key", "terms")
    )


def _build_entity_mentions(texts: DataFrame) -> DataFrame:
    """Each text's entities and pools, with the number of texts that hold each and of their terms.

    Entities held by the very same texts have the same statistics and are numbered as one, so that
    a directory of thousands of addresses doesn't pair each of them with each of its words.
    """

    def counted(held: DataFrame, number: Column, pooled: bool) -> DataFrame:
        totals = held.groupBy("value").agg(
            number.alias("entity"),
            F.count("key").alias("with_entity"),
            F.sum("text_terms").alias("entity_terms"),
        )
        return join_lookup(held, totals, ["value"], "inner").withColumn(
            "pooled", F.lit(pooled)
        )

    sized = texts.withColumn("text_terms", F.size(_distinct_terms()))
    values = F.explode(F.array_distinct("entities.value")).alias("value")
    held = materialize(sized.select("key", "text_terms", values), "sanitised")
    alone = counted(held, F.bit_xor(F.xxhash64("key")), pooled=False)
    kind = F.substring_index("value", ":", 1).alias("value")
    one_offs = (
        alone.filter(F.col("with_entity") == 1)
        .select("key", "text_terms", kind)
        .distinct()
    )
    pools = counted(one_offs, F.xxhash64("value"), pooled=True)
    return alone.unionByName(pools).drop("value", "text_terms").distinct()


def _distinct_terms() -> Column:
    words = F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _compute_document_frequencies(evidence: DataFrame) -> DataFrame:
    """In how many texts of the whole corpus each term appears."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    )
    counts = evidence.select(F.explode(terms).alias("term")).groupBy("term").count()
    return materialize(counts, "sanitised")


def _filter_disclosing_pairs(
    pairs: DataFrame, counts: DataFrame, test: DisclosureTest
) -> DataFrame:
    """The pairs whose term discloses the entity, and whether its stem may stand in for it."""
    with_entity, with_term, with_both = map(
        F.col, ["with_entity", "with_term", "with_both"]
    )
    by_count = counts.groupBy(F.col("count").alias("with_term"))
    spectrum = materialize(
        by_count.agg(F.count(F.lit(1)).alias("equally_rare")), "sanitised"
    )
    corpus_terms = (
        spectrum.agg(F.sum(with_term * F.col("equally_rare"))).first()[0] or 1
    )
    share = F.col("entity_terms") / corpus_terms
    equally_rare = F.coalesce("equally_rare", F.lit(1))
    sure = ~F.col("pooled") & (with_both >= test.sure_support)
    tied = (
        join_lookup(pairs, counts, ["term"], "left")
        .withColumn("with_term", F.greatest("count", with_both))
        .filter(test.fails(with_entity, with_term, with_both))
    )
    risky = (
        join_lookup(tied, spectrum, ["with_term"], "left")
        .filter(sure | test.beats_chance(share, with_term, with_both, equally_rare))
        .withColumn("stem", _stem())
    )
    # A stem is in at least as many texts as its commonest term, so this errs towards removal.
    stems = counts.groupBy(_stem().alias("stem")).agg(F.max("count").alias("with_stem"))
    stem_is_safe = ~test.fails(
        with_entity, F.greatest("with_stem", with_entity), with_entity
    )
    return join_lookup(risky, stems, ["stem"], "left").select(
        "entity", "term", stem_is_safe.alias("stem_is_safe")
    )


def _redact_texts(texts: DataFrame) -> DataFrame:
    """Each text's spans, less the terms that lie inside an entity, and the text without them."""

    def outside_entities(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda reached: F.filter(
                spans,
                lambda span, at: (span["kind"] != TERM_KIND)
                | (span["end"] > reached[at]),
            ),
        )

    def longest_first(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], span["kind"] == TERM_KIND, span.alias("span")
        )

    every_span = F.concat(
        "entities.span", F.coalesce("terms", F.array().cast(REDACTION_SPANS_TYPE))
    )
    in_order = F.sort_array(F.transform(every_span, longest_first))["span"]
    return texts.withColumn("spans", let(in_order, outside_entities)).select(
        F.col("key").alias("_content_key"),
        "spans",
        replace_spans(F.col("text"), F.col("spans")).alias("clean_text"),
    )


def _make_span(start: Column, end: Column, kind: str, replacement: Column) -> Column:
    fields = {
        "start": start,
        "end": end,
        "kind": F.lit(kind),
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "span"
    )


def _stem() -> Column:
    return F.substring("term", 1, STEM_LENGTH)
