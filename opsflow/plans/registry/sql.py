"""DuckDB SQL for the registry queries that do not require sequential log replay."""

_REQUESTS = "(SELECT DISTINCT * FROM otp_requests)"

REGISTRY_ENROLMENT = f"""
WITH checked AS (
    SELECT *, list_filter([
               if(length(client_name) BETWEEN 1 AND 100, NULL, 'name_length'),
               if(regexp_matches(client_name, '[^A-Za-z0-9 _-]'), 'name_characters', NULL),
               if(regexp_matches(given_secret, '[^A-Z2-7=]'), 'secret', NULL)
           ], lambda rule: rule IS NOT NULL) AS failed_rules,
           if(failed_rules = [], trim(client_name, ' '), NULL) AS stored_name
    FROM {_REQUESTS} WHERE endpoint = 'create'
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY stored_name ORDER BY requested_at, request_id) AS turn,
           stored_name IN (SELECT client_name FROM otp_registry) AS taken
    FROM checked)
SELECT request_id,
       CASE WHEN stored_name IS NULL THEN 'invalid' WHEN taken OR turn > 1 THEN 'conflict'
            ELSE 'created' END AS outcome,
       failed_rules, stored_name, replace(stored_name, ' ', '_') AS file_stem,
       outcome = 'created' AND coalesce(given_secret, '') = '' AS secret_made
FROM ranked
"""

REGISTRY_LAST_USED = f"""
SELECT r.client_name, client_id, created_at,
       greatest(r.last_used_at, max(requested_at)) AS last_used_at, count(request_id) AS uses,
       greatest(r.last_used_at, max(requested_at)) IS DISTINCT FROM r.last_used_at AS changed
FROM otp_registry AS r
LEFT JOIN {_REQUESTS} AS q ON q.client_name = r.client_name AND endpoint = 'new_code'
GROUP BY r.client_name, client_id, created_at, r.last_used_at
"""

QR_SECRET_IMPORT = rf"""
WITH imports AS (
    SELECT request_id, qr_text,
           string_split(regexp_extract(split_part(qr_text, '#', 1), '(?s)\?(.*)', 1), '&') AS pairs,
           try(url_decode([p[8:] FOR p IN pairs IF p LIKE 'secret=_%'][1])) AS in_uri,
           CASE WHEN contains(qr_text, 'otpauth://totp/') AND in_uri SIMILAR TO '[A-Z2-7=]+'
                    THEN 'uri'
                WHEN qr_text SIMILAR TO '[A-Z2-7=]+' THEN 'raw' ELSE 'none' END AS found_in
    FROM {_REQUESTS} WHERE endpoint = 'import_qr')
SELECT request_id, CASE found_in WHEN 'uri' THEN in_uri WHEN 'raw' THEN qr_text END AS totp_secret,
       found_in
FROM imports
"""

BUSIEST_ADDRESSES = f"""
SELECT client_ip, count(*) AS requests_estimate, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM {_REQUESTS} WHERE client_ip IS NOT NULL GROUP BY client_ip
QUALIFY 200 * requests_estimate >= total_requests
"""
