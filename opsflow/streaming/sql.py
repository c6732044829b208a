"""DuckDB reference queries for each streaming job's output after all input is processed."""

from opsflow.plans.clinical.sql import (
    HAS_PATIENT,
    LANDED_AT,
    NEWEST_FIRST,
    SEGMENTS,
    parse_timestamp,
    hl7,
)
from opsflow.plans.costs.sql import COST_LATEST_PER_DAY

_MISNAMED = ", ".join(
    f"if({name} <> '' AND NOT starts_with({name}, '{name.upper()}|'), '{name}', NULL)"
    for name in SEGMENTS
)

DEAD_LETTER_STREAM = f"""
WITH checked AS (
    SELECT *, list_filter([{_MISNAMED}], lambda name: name IS NOT NULL) AS bad_segments,
           CASE WHEN coalesce(patientid, '') = '' THEN 'no_patient'
                WHEN coalesce(pid, '') = '' THEN 'no_pid'
                WHEN len(bad_segments) > 0 THEN 'bad_segment' END AS reason
    FROM adt_messages)
SELECT object_key, feed, if(reason IS NULL, 'good', 'failed') AS destination, reason, bad_segments
FROM checked
"""

PATIENT_UPSERT_STREAM = f"""
SELECT tenantid, patientid, object_key, dob, {parse_timestamp("updatedat")} AS updated_at,
       {hl7("PID-5.1")} AS last_name, {hl7("PID-5.2")} AS first_name, {hl7("PID-11.3")} AS city,
       {hl7("PID-11.4")} AS state
FROM adt_messages WHERE {HAS_PATIENT}
QUALIFY row_number() OVER (PARTITION BY tenantid, patientid ORDER BY {NEWEST_FIRST}) = 1
"""

FEED_VOLUME_STREAM = f"""
SELECT feed, date_trunc('hour', coalesce(created, landed)) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (WHERE landed > created + INTERVAL 1 HOUR) AS late_deliveries,
       count(*) - count(created) AS undated
FROM (SELECT feed, {parse_timestamp("createdat")} AS created, {LANDED_AT} AS landed FROM adt_messages)
GROUP BY ALL
"""

COST_SPEND_STREAM = f"""
SELECT account_id, time_period, service, run_timestamp, sum(amount) AS total_amount
FROM ({COST_LATEST_PER_DAY}) WHERE cost_type = 'AmortizedCost' GROUP BY ALL
"""
