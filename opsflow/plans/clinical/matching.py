"""Match patient records that share no identifier by name, birth date and address.

Each *rule* derives match keys that tolerate certain errors, and records that share a key form a
candidate *group*. The probability that two records in a group are the same person is learned per
rule from records already linked by identifiers. Groups that meet the threshold are then linked.

All pairs are accounted for without being generated. Pair counts are derived from group sizes,
and since all members of a group match each other, linking each to the minimum patient key gives
the same clusters as linking every pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    log10,
    nullif,
    pmod,
    regexp_replace,
    regexp_substr,
    struct,
    substring_index,
    translate,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from opsflow.functions import hl7
from opsflow.operators.graphs import connected_components
from opsflow.operators.keyed import last_per_key, skew_aware_join
from opsflow.plans.clinical.identity import build_identity_clusters
from opsflow.plans.clinical.messages import (
    PATIENT_KEYS,
    RECENCY_ORDER,
    filter_patient_messages,
)
from opsflow.plans.clinical.patients import ADDRESS_FIELDS, NAME_FIELDS
from opsflow.sinks.store import Store
from opsflow.storage import materialize


def _exact_match_sql(*fields: str) -> str:
    """Return SQL like `_fuzzy_match_sql` for a rule in which all fields must match exactly."""
    return _fuzzy_match_sql("''", *fields)


def _fuzzy_match_sql(fuzzy_field: str, *exact_fields: str) -> str:
    """Return SQL for the field that may contain a typo and the blocking key that must match."""
    return f"{fuzzy_field}, {_concat_sql(*exact_fields)}"


def _concat_sql(*fields: str) -> str:
    return " || ' ' || ".join(fields)


EXACT_RULES = {
    "same_name_and_birth": _exact_match_sql("last_name", "first_name", "birth"),
    "same_name_birth_and_home": _exact_match_sql(
        "last_name", "first_name", "birth", "home"
    ),
}
# Scored only on pairs whose names or birth dates differ, since the exact rules cover the rest.
FUZZY_RULES = {
    "swapped_names": _exact_match_sql(
        "least(last_name || ' ' || first_name, first_name || ' ' || last_name)", "birth"
    ),
    "names_sound_alike": _exact_match_sql(
        "soundex(last_name)", "soundex(first_name)", "birth"
    ),
    "mistyped_last_name": _fuzzy_match_sql("last_name", "first_name", "birth"),
    "mistyped_first_name": _fuzzy_match_sql("first_name", "last_name", "birth"),
    "mistyped_birth": _fuzzy_match_sql("birth", "last_name", "first_name"),
    "other_last_name": _exact_match_sql("first_name", "birth", "home"),
    "other_first_name": _exact_match_sql("last_name", "birth", "home"),
    "other_birth": _exact_match_sql("last_name", "first_name", "home"),
    "mistyped_first_name_other_last_name": _fuzzy_match_sql(
        "first_name", "birth", "home"
    ),
    "mistyped_first_name_other_birth": _fuzzy_match_sql(
        "first_name", "last_name", "home"
    ),
    "mistyped_last_name_other_birth": _fuzzy_match_sql(
        "last_name", "first_name", "home"
    ),
    "mistyped_last_name_same_initial": _fuzzy_match_sql(
        "last_name", "left(first_name, 1)", "birth"
    ),
}

# `crowd` is a group's log10 size bucket. Placeholder names produce very large groups.
MATCH_PATTERN_COLUMNS = ["rule", "crowd"]
HELD_OUT_PERCENT = 20

# The card number that front desks enter when no card is shown.
PLACEHOLDER_CARD = "999999999"

_BLOCK_KEYS = ["intact", "rule"]
_FORM_KEYS = [*_BLOCK_KEYS, "form"]
_GROUP_KEYS = [*_BLOCK_KEYS, "key"]

# Hash the string and each single-character deletion, so strings one typo apart share a key.
_DELETION_HASHES_SQL = """array_distinct(
    transform(sequence(1, length(text) + 1), place -> xxhash64(overlay(text, '', place, 1))))"""


def match_patients(
    messages_df: DataFrame, model_path: str, threshold: float = 0.5
) -> DataFrame:
    """Run `match_records` on the feeds' patients, using identity clusters as training labels."""
    return match_records(
        _build_patient_records(messages_df), model_path, threshold
    ).selectExpr(
        "patient.*",
        "match.tenantid AS match_tenantid",
        "match.patientid AS match_patientid",
        "rule",
        "probability",
        "already_linked",
    )


def match_registrations(
    registrations_df: DataFrame, model_path: str, threshold: float = 0.5
) -> DataFrame:
    """Run `match_records` on front-desk registrations, using health card numbers as labels."""
    card_number = trim("exchange_id")
    birth_date = regexp_replace(trim("dob"), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3$1$2")
    name_cols = col("last_name"), col("first_name")
    records_df = registrations_df.select(
        col("registration_id").alias("patient"),
        when(~card_number.isin("", PLACEHOLDER_CARD), card_number).alias("person"),
        *_normalize_match_fields(
            *name_cols, birth_date, col("street"), col("postal_code")
        ),
    )
    renames = {"patient": "registration_id", "match": "match_registration_id"}
    return match_records(records_df, model_path, threshold).withColumnsRenamed(renames)


def match_records(
    records_df: DataFrame, model_path: str, threshold: float = 0.5
) -> DataFrame:
    """Train and save the model, and return each `patient` predicted to be a duplicate.

    `match` is the minimum patient key among those connected by groups that meet the threshold.
    `rule` and `probability` describe the patient's strongest evidence. A match is new unless it is
    `already_linked`, meaning both records have the same `person` label (null when unknown).

    Some persons are held out from training. The store's `evaluation` table reports pairwise
    precision and recall for them.
    """
    records_df = materialize(records_df, "records")
    candidates_df = materialize(build_candidate_groups(records_df), "groups")
    training_df = candidates_df.filter(isnotnull("person") & ~_is_held_out())
    with Store(records_df.sparkSession, model_path).commit() as commit:
        model_df = commit.write(
            "model",
            estimate_match_probabilities(
                count_pairs_by_pattern(training_df),
                candidates_df.select(MATCH_PATTERN_COLUMNS).distinct(),
            ),
        )
        accepted_patterns_df = model_df.filter(col("probability") >= threshold)
        accepted_candidates_df = candidates_df.join(
            broadcast(accepted_patterns_df), MATCH_PATTERN_COLUMNS
        )
        matches_df = materialize(_resolve_matches(accepted_candidates_df), "matches")
        commit.write("evaluation", _evaluate_matches(records_df, matches_df))
    return matches_df


def build_candidate_groups(records_df: DataFrame) -> DataFrame:
    """Return the members of every candidate group with more than one distinct `spelling`.

    Each group belongs to a *block*, the records that share a rule's blocking key (`intact`). Match
    keys are therefore generated after the shuffle, once per distinct text value (`form`) in the
    block rather than once per record.
    """
    spelling_hash_sql = "xxhash64(last_name, 0, first_name, 0, birth)"
    rules = [
        *(
            f"'{name}', {rule_sql}, xxhash64(patient)"
            for name, rule_sql in EXACT_RULES.items()
        ),
        *(
            f"'{name}', {rule_sql}, {spelling_hash_sql}"
            for name, rule_sql in FUZZY_RULES.items()
        ),
    ]
    stack_sql = (
        f"stack({len(rules)}, {', '.join(rules)}) AS (rule, text, intact, spelling)"
    )
    per_rule_df = records_df.selectExpr("patient", "person", stack_sql).dropna(
        subset=["text", "intact"]
    )
    text_stats_df = per_rule_df.groupBy(*_BLOCK_KEYS, "text").agg(
        count("*").alias("size"),
        F.min("spelling").alias("low"),
        F.max("spelling").alias("high"),
    )
    text_hash = xxhash64("text").alias("form")
    match_keys_df = _filter_multiple_spellings(text_stats_df, _BLOCK_KEYS).select(
        *_BLOCK_KEYS,
        text_hash,
        "size",
        "low",
        "high",
        explode(expr(_DELETION_HASHES_SQL)).alias("key"),
    )
    groups_df = _filter_multiple_spellings(match_keys_df, _GROUP_KEYS).select(
        *_FORM_KEYS, "key", "crowd"
    )
    block_members_df = per_rule_df.select(
        *_BLOCK_KEYS, text_hash, "patient", "person", "spelling"
    )
    return skew_aware_join(
        block_members_df, _with_shuffle_hint(groups_df), _FORM_KEYS, "inner"
    ).drop("form")


def count_pairs_by_pattern(candidates_df: DataFrame) -> DataFrame:
    """Count each pattern's within-group `pairs` that differ in spelling, and those `confirmed`.

    Both counts subtract the pairs with identical spelling from the total. A pair is confirmed if
    identifiers link both records to the same `person`.
    """
    group_cols = [*_GROUP_KEYS, "crowd"]
    grouping_sets = [
        group_cols,
        [*group_cols, "person"],
        [*group_cols, "spelling"],
        [*group_cols, "person", "spelling"],
    ]
    sizes_df = candidates_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        count("*").cast("decimal(13,0)").alias("size")
    )
    signed_pairs = "if(spelling IS NULL, 0.5, -0.5) * size * (size - 1)"
    return sizes_df.groupBy(*MATCH_PATTERN_COLUMNS).agg(
        expr(f"double(sum({signed_pairs}) FILTER (WHERE person IS NULL)) AS pairs"),
        expr(
            f"double(sum({signed_pairs}) FILTER (WHERE person IS NOT NULL)) AS confirmed"
        ),
    )


def estimate_match_probabilities(
    counts_df: DataFrame, patterns_df: DataFrame, smoothing: float = 2.0
) -> DataFrame:
    """Estimate each pattern's `probability` as the fraction of pairs confirmed by identifiers.

    The estimate is conservative: duplicates without a shared identifier count as non-matches, and
    `smoothing` adds unconfirmed pseudo-counts to penalize small samples. A pattern with no training
    pairs (`learnt` is false) falls back to its rule's nearest smaller size bucket, divided by the
    size ratio, or to 0 if there is none.
    """
    has_training_pairs = col("learnt")
    bucket_size = F.pow(10, "crowd")
    match_rate = when(has_training_pairs, col("confirmed") / (col("pairs") + smoothing))
    scaled_fallback_rate = last(match_rate * bucket_size, True).over(
        Window.partitionBy("rule").orderBy("crowd")
    )
    return (
        patterns_df.join(counts_df, MATCH_PATTERN_COLUMNS, "left")
        .withColumn("learnt", zeroifnull("pairs") > 0)
        .withColumn(
            "probability",
            coalesce(match_rate, scaled_fallback_rate / bucket_size, lit(0.0)),
        )
    )


def _filter_multiple_spellings(
    text_stats_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Keep the blocks or groups with multiple spellings and add their size bucket (`crowd`)."""
    group_window = Window.partitionBy(*group_cols)
    flagged_df = text_stats_df.select(
        "*",
        log10(F.sum("size").over(group_window)).cast("int").alias("crowd"),
        (F.min("low").over(group_window) < F.max("high").over(group_window)).alias(
            "varied"
        ),
    )
    return flagged_df.filter("varied").drop("varied")


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast, as both sides grow with the patient count.

    Spark decides based on compressed size, but a broadcast takes many times that in memory.
    """
    return df.hint("merge")


def _is_held_out() -> Column:
    return pmod(xxhash64("person"), 100) < HELD_OUT_PERCENT


def _evaluate_matches(records_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Compute precision and recall over ordered pairs whose first record is held out.

    Pair counts are derived from group sizes.
    """
    labeled_df = records_df.dropna(subset="person").join(
        _with_shuffle_hint(matches_df), "patient", "left"
    )
    contingency_df = labeled_df.groupBy(
        "person", coalesce("match", "patient").alias("found")
    ).count()
    record_count = col("count").cast("double")
    held_out_count = F.sum(when(_is_held_out(), record_count))

    def count_pairs(*group_cols: str) -> Column:
        group_pairs_df = contingency_df.groupBy(*group_cols).agg(
            (held_out_count * (F.sum(record_count) - 1)).alias("pairs")
        )
        return group_pairs_df.agg(F.sum("pairs")).scalar()

    counts_df = records_df.sparkSession.range(1).select(
        count_pairs("person").alias("true_pairs"),
        count_pairs("found").alias("found_pairs"),
        count_pairs("person", "found").alias("right_pairs"),
    )
    denominators = {"precision": "found_pairs", "recall": "true_pairs"}
    return counts_df.withColumns(
        {
            metric: try_divide("right_pairs", denominator)
            for metric, denominator in denominators.items()
        }
    )


def _resolve_matches(accepted_candidates_df: DataFrame) -> DataFrame:
    representatives_df = accepted_candidates_df.groupBy(*_GROUP_KEYS).agg(
        F.min("patient").alias("target")
    )
    linked_df = skew_aware_join(
        accepted_candidates_df,
        _with_shuffle_hint(representatives_df),
        _GROUP_KEYS,
        "inner",
    )
    edges_df = linked_df.withColumnRenamed("patient", "source")
    evidence_df = accepted_candidates_df.selectExpr(
        "patient AS node", "person", "rule", "probability"
    )
    best_evidence_df = last_per_key(evidence_df, ["node"], ["probability", "rule"])
    matched_df = materialize(
        connected_components(edges_df).join(
            _with_shuffle_hint(best_evidence_df), "node"
        ),
        "matched",
    )
    canonical_df = matched_df.groupBy("component").agg(
        F.min(struct("node", "person")).alias("least")
    )
    duplicates_df = skew_aware_join(
        matched_df, _with_shuffle_hint(canonical_df), "component", "inner"
    ).filter("node <> least.node")
    return duplicates_df.selectExpr(
        "node AS patient",
        "least.node AS match",
        "rule",
        "probability",
        "(person = least.person) <=> true AS already_linked",
    )


def _build_patient_records(messages_df: DataFrame) -> DataFrame:
    """Return the latest demographics for each `patient`, with its identity cluster as `person`."""
    name_cols = (hl7.value(NAME_FIELDS[name]) for name in ("last_name", "first_name"))
    address_cols = (
        hl7.value(ADDRESS_FIELDS[name]) for name in ("street", "postal_code")
    )
    pid_messages_df = filter_patient_messages(messages_df).filter(
        hl7.has_valid_segment_name("pid")
    )
    latest_df = last_per_key(
        pid_messages_df.select(*PATIENT_KEYS, *RECENCY_ORDER, "dob", "pid"),
        PATIENT_KEYS,
        RECENCY_ORDER,
    )
    return latest_df.join(build_identity_clusters(messages_df), PATIENT_KEYS).select(
        struct(*PATIENT_KEYS).alias("patient"),
        struct("cluster_tenantid", "cluster_patientid").alias("person"),
        *_normalize_match_fields(
            *name_cols, coalesce(hl7.value("PID-7.1"), "dob"), *address_cols
        ),
    )


def _normalize_match_fields(
    last_name: Column,
    first_name: Column,
    birth_date: Column,
    street: Column,
    postal_code: Column,
) -> list[Column]:
    """Normalize case and strip punctuation in the fields that the rules compare.

    `home` is the house number and postal code, so street spellings and unit numbers are ignored.
    """

    def normalize(text: Column) -> Column:
        return nullif(regexp_replace(upper(text), r"[^\p{L}\p{N}]", ""), lit(""))

    house_number = substring_index(trim(street), " ", 1)
    return [
        normalize(last_name).alias("last_name"),
        normalize(first_name).alias("first_name"),
        regexp_substr(translate(birth_date, "-/.", ""), lit(r"\A\d{8}")).alias("birth"),
        concat(normalize(house_number), lit(" "), normalize(postal_code)).alias("home"),
    ]
