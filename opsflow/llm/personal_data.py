"""Finding personal data by bootstrapping, with built-in functions only.

Well-formed emails, IP addresses, card and phone numbers are the *seeds*. The words around them
induce lexical *patterns*. Patterns and identifier-like *instances* form a graph, in which each side
is scored from the other in turn, after Agichtein and Gravano's Snowball. So a corpus that often
says "call me on +44 ..." gives away the local number that follows "call me on" elsewhere.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    get,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from opsflow.llm.corpus import deduplicate_by_doc_id, select_texts
from opsflow.llm.spans import locate_matches, with_spans_replaced
from opsflow.storage import materialize, materialize_with_count

# The forms of the seeds. Look-behinds and possessive repeats keep the scan linear and off the
# stack on long runs of letters or digits; they do not change what is found.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# What could be an identifier: digits in groups, or a token with a digit, an underscore or an @.
_CANDIDATE = "candidate"
_CANDIDATE_REGEX = (
    r"(?<![\w@.+-])(?:\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)++(?![\w@])"
    r"|(?=[A-Za-z.+-]*+[0-9@_])[\w@]++(?:[.+-][\w@]++)*+)"
)
_CANDIDATE_MIN_CHARS = 6
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9])"


@dataclass(frozen=True)
class BootstrapConfig:
    """How patterns earn trust.

    A pattern's *support* for a kind is the summed confidence of its distinct instances of that
    kind. Its confidence is that support over all its instances plus one, where an instance of
    unknown kind counts as `unknown_weight`. A pattern with `min_support` and `min_confidence` is
    trusted. Its instances get the noisy-or of their trusted patterns times `damping`, so evidence
    weakens with each step away from the seeds. Scoring stops after `passes`, or once a pass finds
    nothing new.
    """

    passes: int = 3
    min_support: float = 3.0
    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    damping: float = 0.95


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Each document's `spans`: `kind`, `start`, `end`, `confidence` and `well_formed`.

    Spans are sorted by start, then by kind as in `SEED_FORMS`. Well-formed spans of different kinds
    may overlap; a discovered span overlaps no other. `seeds` may name further known identifiers by
    `kind` and `value`, such as staff numbers. Of equally likely kinds the last by name wins.

    A null or empty text has no spans. Rows without an id are left out, and rows that share one give
    one result. Copies of a text add no evidence, because the graph's edges are distinct.
    """
    texts = select_texts(docs)
    found = texts.select("doc_id").join(
        _find_spans(texts, bootstrap, seeds), "doc_id", "left"
    )
    return found.withColumn("spans", coalesce("spans", array()))


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """All columns, with `[kind]` in each text in place of the spans of `find_personal_data`.

    A document without a span, one with a null text included, is unchanged.
    """
    found = materialize(
        _find_spans(select_texts(docs), bootstrap, seeds), "personal-data"
    )
    return with_spans_replaced(
        deduplicate_by_doc_id(docs), found, lambda s: format_string("[%s]", s.kind)
    )


def _find_spans(
    texts: DataFrame, bootstrap: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """The `spans` of each document that has any."""
    mentions = materialize(_extract_mentions(texts), "mentions")
    well_formed = mentions.filter("well_formed").withColumn("confidence", lit(1.0))
    known = well_formed.select("instance", "kind")
    if seeds is not None:
        known = known.union(seeds.select(lower("value"), "kind").dropna())
    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    instances = _bootstrap_instances(
        materialize(edges, "pattern-edges"), known, bootstrap
    )
    discovered = (
        mentions.filter("NOT well_formed").drop("kind").join(instances, "instance")
    )

    rank = array_position(lit(list(SEED_REGEXES)), col("kind"))
    span = struct("kind", "start", "end", "confidence", "well_formed").alias("span")
    ordered = array_sort(collect_list(struct("start", rank, span))).getField("span")
    return (
        well_formed.unionByName(discovered)
        .groupBy("doc_id")
        .agg(ordered.alias("spans"))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """The well-formed matches and the candidates that overlap none, each with its patterns."""
    # Every form needs one of these characters, and most prose has none.
    promising = texts.filter(col("text").rlike("[0-9@_]"))
    matches = locate_matches(promising, {**SEED_REGEXES, _CANDIDATE: _CANDIDATE_REGEX})
    matches = matches.withColumn(
        "well_formed", _is_well_formed(col("kind"), col("value"))
    )

    start = col("start")
    end = col("end")
    well_formed = col("well_formed")
    document = Window.partitionBy("doc_id")
    taken_until = F.max(when(well_formed, end)).over(document.orderBy(start))
    taken_from = F.min(when(well_formed, start)).over(document.orderBy(start.desc()))
    overlaps = coalesce((taken_until > start) | (taken_from < end), lit(False))
    candidate = (col("kind") == _CANDIDATE) & (length("value") >= _CANDIDATE_MIN_CHARS)
    kept = matches.withColumn("kept", well_formed | (candidate & ~overlaps)).filter(
        "kept"
    )
    described = lower("value").alias("instance"), _context_patterns().alias("patterns")
    return kept.select("doc_id", "kind", "start", "end", "well_formed", *described)


def _is_well_formed(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "ip", value.rlike(rf"^(?>{_OCTET}\.?){{4}}$"))
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns() -> Column:
    """The word before a mention, the two before it, the two around it and the two after it."""
    before, after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_last, last = (try_element_at(before, lit(place)) for place in (-2, -1))
    first = get(after, 0)
    second = get(after, 1)
    space = lit(" ")
    patterns = array(
        concat(last, lit(" _")),
        concat(second_last, space, last, lit(" _")),
        concat(last, lit(" _ "), first),
        concat(lit("_ "), first, space, second),
    )
    return array_compact(patterns)


def _bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The `kind` and `confidence` of every seed and of every `instance` that is discovered."""
    certain = seeds.groupBy("instance").agg(F.max("kind").alias("kind"))
    certain, count = materialize_with_count(
        certain.withColumn("confidence", lit(1.0)), "seeds"
    )
    instances = certain
    for _ in range(bootstrap.passes):
        trusted = materialize(
            _select_trusted_patterns(edges, instances, bootstrap), "patterns"
        )
        belief = bootstrap.damping * (1 - product(1 - col("confidence")))
        votes = edges.join(trusted, "pattern").groupBy("instance", "kind")
        scored = certain.union(votes.agg(F.round(belief, 9)))
        best = scored.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        best = best.select("instance", "best.kind", "best.confidence")
        count_before = count
        instances, count = materialize_with_count(best, "instances")
        if count == count_before:
            break
    return instances


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    weight = when(col("kind").isNull(), bootstrap.unknown_weight).otherwise(1.0)
    by_kind = (
        edges.join(instances, "instance", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.round(F.sum("confidence"), 9).alias("support"),
            F.sum(weight).alias("weight"),
        )
    )
    totals = by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"), F.sum("weight").alias("weight")
    )
    support = col("best.support")
    confidence = F.round(support / (col("weight") + 1), 9)
    trusted = (support >= bootstrap.min_support) & (
        confidence >= bootstrap.min_confidence
    )
    return totals.filter(trusted).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )
