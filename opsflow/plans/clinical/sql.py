"""DuckDB SQL equivalents of the clinical queries."""

from opsflow.plans.sql import json_object, strict_date


def hl7(position_code: str) -> str:
    """Return SQL that extracts the value at an HL7 position such as `PID-11.4`."""
    segment, field, component = position_code.replace("-", ".").split(".")
    return f"""CASE WHEN starts_with({segment}, '{segment}|') THEN [
        string_split(r, '^')[{component}]
        FOR r IN string_split(string_split({segment}, '|')[{field} + 1], '~')
        IF string_split(r, '^')[{component}] <> ''][-1] END"""


def parse_timestamp(text: str) -> str:
    """Return SQL that parses `yyyy-MM-dd HH:mm[:ss]` as a timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d(:\d\d)?')
                     THEN try_strptime({text}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"""


def _parse_compact_timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{12}}(\d\d)?')
                     THEN try_strptime(rpad({text}, 14, '0'), '%Y%m%d%H%M%S') END"""


def _unpivot_segments(messages: str) -> str:
    return f"""(
        SELECT * REPLACE (upper(segment_name) AS segment_name)
        FROM (UNPIVOT {messages} ON {", ".join(SEGMENTS)} INTO NAME segment_name VALUE segment))"""


def _explode_components(messages: str) -> str:
    return f"""(
        WITH fields AS (
            SELECT * EXCLUDE (segment), unnest(string_split(segment, '|')) AS field,
                   generate_subscripts(string_split(segment, '|'), 1)::INT - 1 AS field_no
            FROM {_unpivot_segments(messages)} WHERE starts_with(segment, segment_name || '|')
        ), repetitions AS (
            SELECT * EXCLUDE (field), unnest(string_split(field, '~')) AS repetition,
                   generate_subscripts(string_split(field, '~'), 1)::INT AS repetition_no
            FROM fields WHERE field_no > 0
        ), components AS (
            SELECT * EXCLUDE (repetition), unnest(string_split(repetition, '^')) AS component_value,
                   generate_subscripts(string_split(repetition, '^'), 1)::INT AS component_no
            FROM repetitions)
        SELECT *, segment_name || '-' || field_no || '.' || component_no AS position_code
        FROM components WHERE component_value <> '')"""


def _with_column_names(positions: str, numbered: bool = False) -> str:
    suffix = "if(repetition_no = 1, '', '_' || repetition_no)" if numbered else "''"
    hash_suffix, max_prefix_bytes = (
        ("'_' || sha256(full_name)[:10]", 51) if numbered else ("''", 62)
    )
    return f"""(
        SELECT *,
            lower(segment_name || '_' || field_no || '_' || CASE
                WHEN field_label IS NULL AND component_no = 1 THEN 'none_st_none'
                WHEN field_label IS NULL THEN 'none_st_' || component_no || '_none'
                ELSE field_label || '_' || data_type || '_'
                     || coalesce(component_no || '_' || component_label, 'none')
            END) || {suffix} AS generated_name,
            CASE WHEN (segment_name = 'PID' AND field_no = 12) OR (field_no = 1 AND segment_name IN
                      ('PID', 'PV1', 'IN1', 'EVN', 'OBX', 'AL1', 'GT1', 'DG1')) THEN 'field'
                 WHEN data_type || '_' || component_no IN ('CX_4', 'CX_5', 'XTN_2', 'XTN_3',
                      'XTN_5', 'XTN_6', 'XTN_7', 'XCN_4', 'XPN_3') THEN 'component'
                 WHEN generated_name IN ('pid_3_patient_identifier_list_cx_1_id_number',
                      'pv1_3_assigned_patient_location_pl_7_building') THEN 'name'
            END AS dropped_by,
            coalesce(if({suffix} = '', rename_to, NULL), generated_name) AS full_name,
            CASE WHEN dropped_by IS NOT NULL THEN NULL
                 WHEN strlen(full_name) <= 63 THEN full_name
                 ELSE [full_name[:n] FOR n IN range(63) IF strlen(full_name[:n]) <= {max_prefix_bytes}][-1]
                      || {hash_suffix}
            END AS column_name
        FROM {positions} LEFT JOIN hl7_dictionary USING (position_code))"""


def _latest_non_null(value: str) -> str:
    return f"first({value} ORDER BY {NEWEST_FIRST}) FILTER (WHERE {value} IS NOT NULL)"


SEGMENTS = "pid pv1 pv2 pd1 evn in1 in2 obx al1 gt1 zpv dg1 nk1".split()
ENVELOPE = "patientid, tenantid, dob, id, updatedat, createdat, visitnumber, msh, evn, pid, pv1"
IS_SERVED = f"{hl7('PID-11.4')} IN ('CA', 'OR', 'WA', 'ID', 'UT')"
HAS_PATIENT = "tenantid <> '' AND patientid <> ''"
NEWEST_FIRST = f"{parse_timestamp('updatedat')} DESC NULLS LAST, id DESC NULLS LAST, object_key DESC"
LANDED_AT = "make_timestamp(epoch_us(landed_at))"

HL7_COMPONENTS = f"""
SELECT object_key, segment_name, field_no, repetition_no, component_no, component_value
FROM {_explode_components("adt_messages")}
"""

HL7_UNPARSABLE_SEGMENTS = f"""
SELECT object_key, feed, segment_name, segment,
       CASE WHEN contains(segment, '|') THEN 'wrong_name' ELSE 'no_fields' END AS reason
FROM {_unpivot_segments("adt_messages")}
WHERE segment <> '' AND NOT starts_with(segment, segment_name || '|')
"""

HL7_COLUMN_NAMES = f"""
WITH used AS (
    SELECT position_code, segment_name, field_no, component_no,
           count(DISTINCT object_key) AS rows_filled
    FROM {_explode_components("adt_messages")} GROUP BY ALL)
SELECT position_code, rows_filled, generated_name, dropped_by, column_name FROM {_with_column_names("used")}
"""

HL7_REPETITION_NAMES = f"""
WITH used AS (
    SELECT position_code, segment_name, field_no, component_no, repetition_no,
           count(*) AS rows_filled
    FROM {_explode_components("adt_messages")} GROUP BY ALL)
SELECT position_code, repetition_no, rows_filled, generated_name, dropped_by, column_name
FROM {_with_column_names("used", numbered=True)}
"""

PATIENT_REPETITION_LOAD = f"""
WITH messages AS (
    SELECT min(object_key) AS object_key, * EXCLUDE (object_key, landed_at) FROM adt_messages
    WHERE {IS_SERVED} GROUP BY ALL
), cells AS (
    FROM {_explode_components("messages")})
SELECT 'v5_' || replace(feed, '-', '_') AS target_table, object_key, position_code, repetition_no,
       if(full_name = 'pid_3_patient_identifier_list_cx_1_id_number_2', 'pt_id_2', full_name)
           AS column_name,
       component_value AS cell_value
FROM {_with_column_names("cells", numbered=True)}
WHERE dropped_by IS NULL AND generated_name <> 'pid_11_patient_address_xad_1_street_address_2'
"""

_BACKLOG_ENVELOPES = f"""(
    SELECT doc_key, feed, map_from_entries(list((name, content) ORDER BY name)) AS envelope
    FROM (
        SELECT doc_key, feed, lower(member.key) AS name,
               last(member.value ->> '$' ORDER BY member.id) AS content
        FROM adt_backlog, json_each({json_object("doc_json")}) AS member
        WHERE starts_with(doc_key, 'pid_') GROUP BY ALL)
    WHERE content IS NOT NULL GROUP BY ALL)"""

PATIENT_BACKLOG_CATCHUP = f"""
WITH messages AS (
    SELECT feed, min(doc_key) AS doc_key,
           {", ".join(f"envelope['{name}'] AS {name}" for name in ["patientid", "dob", *SEGMENTS])}
    FROM {_BACKLOG_ENVELOPES} GROUP BY feed, envelope
), served AS (
    FROM messages WHERE {IS_SERVED}
), cells AS (
    SELECT feed, doc_key, patientid, dob, position_code, segment_name, field_no, component_no,
           arg_max(component_value, repetition_no) AS cell_value
    FROM {_explode_components("served")} GROUP BY ALL)
SELECT 'v5_' || replace(feed, '-', '_') AS target_table, doc_key, patientid, dob, position_code,
       column_name, cell_value
FROM {_with_column_names("cells")} WHERE dropped_by IS NULL
"""

PATIENT_TABLE_GROWTH = f"""
WITH stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM (
        SELECT DISTINCT * EXCLUDE (object_key, landed_at),
               date_trunc('month', {LANDED_AT})::DATE AS load_month
        FROM adt_messages WHERE {IS_SERVED})
), filled AS (
    SELECT feed, position_code, segment_name, field_no, component_no,
           min(load_month) AS added_in, count(DISTINCT row_id) AS rows_filled
    FROM {_explode_components("stored")} GROUP BY ALL)
SELECT feed, position_code, column_name, added_in,
       (SELECT count(*) FROM stored WHERE feed = c.feed AND load_month < added_in) AS rows_before,
       rows_filled,
       (SELECT count(*) FROM stored WHERE feed = c.feed) AS rows_total
FROM {_with_column_names("filled")} AS c WHERE dropped_by IS NULL
"""

PATIENT_MASTER_MERGE = f"""
SELECT tenantid, patientid, object_key, {parse_timestamp("updatedat")} AS updated_at,
       {hl7("PID-5.1")} AS last_name, {hl7("PID-5.2")} AS first_name, {hl7("PID-11.4")} AS state,
       CASE WHEN bool_and(is_change) OVER patient THEN 'inserted'
            WHEN is_change THEN 'updated'
            WHEN bool_or(is_change) OVER patient THEN 'stale'
            ELSE 'untouched' END AS outcome
FROM (SELECT *, {LANDED_AT} >= TIMESTAMP '2023-10-01' AS is_change FROM adt_messages)
WHERE {HAS_PATIENT}
WINDOW patient AS (PARTITION BY tenantid, patientid)
QUALIFY row_number() OVER (PARTITION BY tenantid, patientid ORDER BY {NEWEST_FIRST}) = 1
"""

NEW_PATIENT_REFERRALS = f"""
WITH known AS (
    SELECT envelope['tenantid'] AS tenantid, envelope['patientid'] AS patientid
    FROM {_BACKLOG_ENVELOPES})
SELECT tenantid, patientid, landed_at AS first_seen, feed, {hl7("PID-5.1")} AS last_name,
       {hl7("PID-5.2")} AS first_name, {hl7("PID-13.1")} AS phone, {hl7("PID-11.4")} AS state,
       {hl7("PV1-3.4")} AS facility
FROM adt_messages ANTI JOIN known USING (tenantid, patientid)
WHERE {HAS_PATIENT} AND {IS_SERVED}
QUALIFY row_number() OVER (PARTITION BY tenantid, patientid ORDER BY landed_at, object_key) = 1
"""

PATIENT_ADDRESS_HISTORY = f"""
WITH stated AS (
    SELECT tenantid, patientid, object_key, {parse_timestamp("updatedat")} AS valid_from,
           {hl7("PID-11.1")} AS street, {hl7("PID-11.3")} AS city, {hl7("PID-11.4")} AS state,
           {hl7("PID-11.5")} AS postal_code
    FROM adt_messages WHERE {HAS_PATIENT}
), counted AS (
    SELECT *, [street, city, state, postal_code] AS address FROM stated
    WHERE valid_from IS NOT NULL AND coalesce(street, city, state, postal_code) IS NOT NULL
    QUALIFY object_key = max(object_key) OVER (PARTITION BY tenantid, patientid, valid_from)
), moves AS (
    FROM counted
    QUALIFY address IS DISTINCT FROM
            lag(address) OVER (PARTITION BY tenantid, patientid ORDER BY valid_from))
SELECT tenantid, patientid, (row_number() OVER patient)::INT AS version_no, street, city, state,
       postal_code, valid_from, lead(valid_from) OVER patient AS valid_to
FROM moves WINDOW patient AS (PARTITION BY tenantid, patientid ORDER BY valid_from)
"""

VISIT_EPISODES = f"""
SELECT *, CASE WHEN discharged_at >= admitted_at
               THEN date_sub('minute', admitted_at, discharged_at) END AS stay_minutes
FROM (
    SELECT tenantid, visitnumber,
           {_latest_non_null("patientid")} AS patientid,
           {_latest_non_null(hl7("PV1-2.1"))} AS patient_class,
           {_latest_non_null(hl7("PV1-3.4"))} AS facility,
           {_latest_non_null(hl7("PV1-4.1"))} AS admission_type,
           {_latest_non_null(hl7("PV1-10.1"))} AS service,
           {_latest_non_null(strict_date("dob"))} AS birth_date,
           {_latest_non_null(_parse_compact_timestamp(hl7("PV1-44.1")))} AS admitted_at,
           {_latest_non_null(_parse_compact_timestamp(hl7("PV1-45.1")))} AS discharged_at
    FROM adt_messages WHERE tenantid <> '' AND visitnumber <> '' GROUP BY tenantid, visitnumber)
"""

READMISSIONS = f"""
WITH stays AS (
    FROM ({VISIT_EPISODES})
    WHERE patient_class = 'I' AND admitted_at IS NOT NULL AND patientid <> '')
SELECT s.tenantid, s.visitnumber, s.patientid, s.discharged_at, n.visitnumber AS next_visitnumber,
       date_sub('minute', s.discharged_at, n.admitted_at) AS gap_minutes
FROM stays AS s
LEFT JOIN stays AS n ON s.tenantid = n.tenantid AND s.patientid = n.patientid
    AND n.admitted_at > s.discharged_at AND n.admitted_at <= s.discharged_at + INTERVAL 720 HOUR
WHERE s.stay_minutes IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.tenantid, s.visitnumber ORDER BY n.admitted_at, n.visitnumber) = 1
"""

DAILY_CENSUS = f"""
SELECT tenantid, facility, midnight::DATE AS census_date, count(*) AS inpatients,
       count(*) - count(discharged_at) AS open_stays
FROM ({VISIT_EPISODES})
JOIN range(TIMESTAMP '2023-08-01', TIMESTAMP '2023-11-01', INTERVAL 1 DAY) AS days(midnight)
    ON admitted_at <= midnight AND coalesce(discharged_at, 'infinity') > midnight
WHERE patient_class = 'I' AND facility IS NOT NULL
GROUP BY ALL
"""

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE listed AS (
    SELECT [tenantid, patientid] AS patient,
           string_split(unnest(string_split(string_split(pid, '|')[4], '~')), '^') AS part
    FROM adt_messages WHERE {HAS_PATIENT} AND starts_with(pid, 'PID|')
), held AS (
    SELECT DISTINCT patient, [part[1], part[4]] AS identifier FROM listed
    WHERE part[1] NOT IN ('', '999999999') AND part[4] <> ''
), reach AS (
    SELECT [tenantid, patientid] AS origin, [tenantid, patientid] AS patient
    FROM adt_messages WHERE {HAS_PATIENT}
    UNION
    SELECT origin, other.patient
    FROM reach JOIN held USING (patient) JOIN held AS other USING (identifier))
SELECT origin[1] AS tenantid, origin[2] AS patientid, min(patient)[1] AS cluster_tenantid,
       min(patient)[2] AS cluster_patientid, count(*) AS cluster_size
FROM reach GROUP BY origin
"""
