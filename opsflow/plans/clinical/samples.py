"""Bulk generation of synthetic envelopes for load testing the clinical jobs."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_format,
    date_from_unix_date,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    split,
    struct,
    timestamp_seconds,
    to_json,
    translate,
)

from opsflow.functions.times import SECONDS_PER_DAY, to_local_time
from opsflow.operators.keyed import spread
from opsflow.plans.clinical.messages import ENVELOPE_FIELDS
from opsflow.sinks.exports import json_array

# The postal abbreviations of the 50 US states.
US_STATES = """AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
               MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY""".split()
EVENT_TYPES = ("A01", "A02", "A03", "A04", "A08")
ENVELOPES_PER_FILE = 5_000

_SYLLABLES = (
    "BA DEN FI GOR HAL JU KEM LO MAR NI OST PEL RUN SA TOV ULM VEK WYN YAR ZED".split()
)
_FIRST_CREATION_SECOND = 1_640_995_200

# HL7 segment templates. Each placeholder names the generated column that fills it.
_SEGMENTS = {
    "MSH": "MSH|^~\\&|SAMPLE|{town}|||{stamp}||ADT^{event}^ADT_A01|{message_no}|P|2.3",
    "EVN": "EVN|{event}|{stamp}||REG|S{postal_code}^{town}^{street}",
    "PID": "PID|1||{id}^^^SAMPLE^MR||{last_name}^{first_name}||{birth}|{sex}|||"
    "{house} {street} ST^^{town}^{state}^{postal_code}^USA^P",
    "PV1": "PV1|1|{patient_class}|WARD^{house}^A^{town}||||||||||||||||{visitNumber}"
    "|||||||||||||||||||||||||{stamp}",
    "IN1": "IN1|1|PLAN{house}||{street} MUTUAL||||||||||||{last_name}^{first_name}",
}


def generate_sample_envelopes(counts: DataFrame, seed: int) -> DataFrame:
    """Generate `count` synthetic envelopes for each `feed`, numbered from 1.

    Each envelope is deterministic given the seed, the feed and its message number.
    """
    file_no = explode(expr(f"sequence(0L, (count - 1) div {ENVELOPES_PER_FILE})"))
    files = counts.filter("count > 0").withColumn("file_no", file_no)
    start_no = col("file_no") * ENVELOPES_PER_FILE + 1
    message_no = explode(
        sequence(start_no, least(start_no + ENVELOPES_PER_FILE - 1, "count"))
    )
    numbered = spread(files, "feed", "file_no").withColumn("message_no", message_no)
    segments = {
        name: _render_template(template) for name, template in _SEGMENTS.items()
    }
    envelopes = numbered.withColumns(_generate_synthetic_values(seed)).withColumns(
        segments
    )
    envelope_json = to_json(struct(*ENVELOPE_FIELDS, "IN1")).alias("envelope_json")
    return envelopes.select("feed", "file_no", "message_no", envelope_json)


def write_samples(counts: DataFrame, seed: int, output_path: str) -> DataFrame:
    """Write synthetic envelopes as JSON files that the feed load can read, and return them.

    The output of `generate_sample_envelopes` is partitioned by feed: `output_path/feed=<name>`.
    """
    envelopes = generate_sample_envelopes(counts, seed)
    file_content = json_array(collect_list("envelope_json"), ",\n")
    files = envelopes.groupBy("feed", "file_no").agg(file_content).drop("file_no")
    files.write.partitionBy("feed").option("maxRecordsPerFile", 1).text(output_path)
    return envelopes.drop("file_no")


def _render_template(template: str) -> Column:
    parts = []
    for literal, name, *_ in string.Formatter().parse(template):
        parts += [lit(literal), col(name).cast("string")] if name else [lit(literal)]
    return concat(*parts)


def _generate_synthetic_values(seed: int) -> dict[str, Column]:
    def random_int(salt: str, min_value: int, max_value: int) -> Column:
        hash_sql = f"xxhash64({seed:d}L, '{salt}', feed, message_no)"
        return expr(f"int({min_value} + pmod({hash_sql}, {max_value - min_value + 1}))")

    def random_choice(salt: str, options: Sequence[str]) -> Column:
        return get(
            split(lit(" ".join(options)), " "), random_int(salt, 0, len(options) - 1)
        )

    def random_word(salt: str) -> Column:
        return concat(
            *(random_choice(f"{salt} {index}", _SYLLABLES) for index in range(3))
        )

    last_creation_second = _FIRST_CREATION_SECOND + 730 * SECONDS_PER_DAY
    created_at = to_local_time(
        timestamp_seconds(
            random_int("created", _FIRST_CREATION_SECOND, last_creation_second)
        )
    )
    birth_date = date_from_unix_date(random_int("born", -40 * 365, 45 * 365))
    patient_id = random_int("patient", 1_000_000, 9_999_999).cast("string")
    created_at_text = date_format(created_at, "yyyy-MM-dd HH:mm")
    return {
        "patientId": patient_id,
        "id": patient_id,
        "tenantId": concat(lit("tenant-"), random_int("tenant", 1, 500)),
        "dob": birth_date.cast("string"),
        "birth": translate(birth_date.cast("string"), "-", ""),
        "createdAt": created_at_text,
        "updatedAt": created_at_text,
        "stamp": date_format(created_at, "yyyyMMddHHmmss"),
        "visitNumber": random_int("visit", 10_000_000, 99_999_999).cast("string"),
        "event": random_choice("event", EVENT_TYPES),
        "patient_class": random_choice("class", "IOE"),
        "sex": random_choice("sex", "MF"),
        "house": random_int("house", 1, 999),
        "state": random_choice("state", US_STATES),
        "postal_code": random_int("postal code", 10_000, 99_999),
        **{
            name: random_word(name)
            for name in ("last_name", "first_name", "street", "town")
        },
    }
