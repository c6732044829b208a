"""DuckDB SQL equivalents of the document queries."""

from opsflow.plans.sql import (
    ROOT,
    select_documents,
    json_integer,
    json_object,
    json_string,
    json_text,
)


def _blank_if_absent(field: str, document: str) -> str:
    return f"if(json_exists({document}, '$.{field}'), {json_text(field, document)}, '')"


def _normalize_json_type(json_type: str) -> str:
    return f"""CASE WHEN {json_type} = 'VARCHAR' THEN 'string'
                    WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower({json_type}) END"""


_USERS = select_documents("users/*")
_ORGS = select_documents("orgs/*")
_CHILDREN = select_documents("users/*/*/*")
_OWNED_PATH_PATTERN = (
    "(users|mobileNotifications|workflows|trendAggregates|trendEvents|orgConfigs)/*"
)
_OWNED_DOCUMENTS = f"""(
    SELECT *, if(piece[1] = 'orgConfigs', {json_text("org_id")}, {json_text("orgId")}) AS org_id
    FROM {select_documents(_OWNED_PATH_PATTERN)})"""
_CLONE_PAIRS = f"""(
    SELECT t.piece[2] AS target_id, d.piece[2] AS donor_id, t.body AS target, d.body AS donor
    FROM {select_documents("cloneRequests/*")} AS r
    JOIN {_USERS} AS t ON t.piece[2] = r.piece[2]
    JOIN {_USERS} AS d ON d.piece[2] = {json_text("donorId", "r.body")}
    WHERE t.body IS NOT NULL AND d.body IS NOT NULL)"""

CLONE_PROFILES = f"""
SELECT target_id, donor_id, {json_text("fullName", "target")} AS full_name,
       {json_text("orgId", "target")} AS org_id, target_id AS device_name,
       {json_integer("lastSignedIn._seconds", "donor")} AS last_signed_in,
       {json_integer("workflowsLastProcessedAt._seconds", "donor")} AS workflows_last_processed_at,
       {json_text("appVersion", "donor")} AS app_version,
       {json_text("deviceModel", "donor")} AS device_model,
       {json_text("platform", "donor")} AS platform,
       CASE WHEN json_type(donor, '$.fcmTokens') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(donor, '$.fcmTokens[*]'))
            THEN json_extract_string(donor, '$.fcmTokens[*]') END AS fcm_tokens,
       {_blank_if_absent("iv", "donor")} AS iv, {_blank_if_absent("hasPin", "donor")} AS has_pin,
       {_blank_if_absent("employeePin", "donor")} AS employee_pin
FROM {_CLONE_PAIRS}
"""

CLONE_CHILD_DOCUMENTS = f"""
WITH copies AS (
    SELECT document_name AS source_name, target_id, string_split(piece[4], '.') AS old_parts,
           [old_parts[1], target_id] || old_parts[3:] AS parts,
           if(len(old_parts) > 2, array_to_string(parts, '.'), piece[4]) AS new_id,
           if(len(old_parts) > 2, array_to_string(parts[:-2], '.'),
              {_blank_if_absent("workflowInstanceId", "body")}) AS workflow_instance_id,
           '{ROOT}users/' || target_id || '/' || piece[3] || '/' || new_id AS new_name
    FROM {_CHILDREN} JOIN {_CLONE_PAIRS} ON piece[2] = donor_id WHERE body IS NOT NULL)
SELECT DISTINCT ON (new_name) new_name AS document_name, source_name, target_id, new_id,
       workflow_instance_id, new_name IN (SELECT document_name FROM store_documents) AS replaced
FROM copies ORDER BY source_name DESC
"""

DOCUMENT_UPSERT = f"""
WITH pending AS (
    SELECT document_name AS write_name, {json_string("path")} AS path,
           {json_string("body")} AS content, {json_integer("writtenAt._seconds")} AS written_at
    FROM {select_documents("pendingWrites/*")}
), winners AS (
    SELECT DISTINCT ON (path) '{ROOT}' || path AS document_name, content FROM pending
    WHERE path <> '' AND content <> '' ORDER BY written_at DESC NULLS LAST, write_name DESC
), existing AS (
    FROM store_documents ANTI JOIN pending ON document_name = write_name)
SELECT document_name, coalesce(content, document_data) AS document_data,
       CASE WHEN content IS NULL THEN 'kept' WHEN document_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM existing FULL JOIN winners USING (document_name)
"""

TENANT_PURGE = f"""
WITH purged AS (
    SELECT document_name, piece, piece[2] AS org_id FROM {_ORGS}
    WHERE piece[2] IN (SELECT {json_text("orgId")} FROM {select_documents("purgeRequests/*")})
), owned AS (
    SELECT document_name, piece, org_id FROM {_OWNED_DOCUMENTS} SEMI JOIN purged USING (org_id)
), children AS (
    SELECT c.document_name, c.piece, org_id
    FROM {select_documents("users/*/(actions|history)/*")} AS c JOIN owned ON c.piece[:2] = owned.piece)
SELECT document_name, piece[-2] AS collection_name, org_id
FROM (FROM purged UNION ALL FROM owned UNION ALL FROM children)
"""

DELETE_LISTED_USERS = f"""
WITH listed AS (
    SELECT {json_text("orgId")} AS org_id, unnest(json_extract(body, '$.values[*]')) AS item
    FROM {select_documents("deleteRequests/*")}
), lists AS (
    SELECT org_id, list(item ->> '$') AS items FROM listed
    WHERE json_type(item) = 'VARCHAR' GROUP BY ALL
), members AS (
    SELECT piece[2] AS user_id, {json_text("orgId")} AS org_id, {json_text("lastName")} AS last_name
    FROM {_USERS})
SELECT user_id, org_id, last_name,
       CASE WHEN list_contains(items, user_id) AND list_contains(items, last_name) THEN 'both'
            WHEN list_contains(items, user_id) THEN 'id'
            WHEN list_contains(items, last_name) THEN 'last_name' END AS matched_by,
       (SELECT count(*) FROM {_CHILDREN} WHERE piece[2] = user_id) AS children_left
FROM members JOIN lists USING (org_id) WHERE matched_by IS NOT NULL
"""

ORPHAN_DOCUMENTS = f"""
SELECT document_name, 'no_user' AS reason, piece[2] AS missing_id FROM {_CHILDREN}
WHERE piece[2] NOT IN (SELECT piece[2] FROM {_USERS})
UNION ALL
SELECT document_name, 'no_org_id', NULL FROM {_OWNED_DOCUMENTS} WHERE coalesce(org_id, '') = ''
UNION ALL
SELECT document_name, 'no_org', org_id FROM {_OWNED_DOCUMENTS}
WHERE org_id <> '' AND org_id NOT IN (SELECT piece[2] FROM {_ORGS})
"""

MANAGER_CHAINS = f"""
WITH RECURSIVE members AS (
    SELECT piece[2] AS user_id, nullif({json_text("managerId")}, '') AS manager_id FROM {_USERS}
), chains AS (
    SELECT user_id, if(manager_id IS NULL, 'complete', 'broken') AS ending, user_id AS top_user_id,
           0 AS depth
    FROM members WHERE manager_id IS NULL OR manager_id NOT IN (SELECT user_id FROM members)
    UNION ALL
    SELECT members.user_id, ending, top_user_id, depth + 1
    FROM chains JOIN members ON manager_id = chains.user_id)
SELECT user_id, coalesce(ending, 'cycle') AS chain_status, top_user_id, depth
FROM members LEFT JOIN chains USING (user_id)
"""

MANAGER_DOCUMENTS = f"""
SELECT document_name, document_id, document_data, piece[2] AS user_id FROM {_USERS}
WHERE {json_text("role")} = 'manager'
"""

ORG_USER_EXPORT = f"""
WITH orgs AS (
    SELECT piece[2] AS org_id, {json_text("name")} AS org_name FROM {_ORGS}
), members AS (
    SELECT org_id, org_name, coalesce({json_text("id")}, piece[2]) AS user_id,
           {json_text("firstName")} AS first_name, {json_text("lastName")} AS last_name,
           {json_text("mobilePhone")} AS mobile_phone, {json_text("email")} AS email,
           if({json_text("id")} IS NULL, '', {json_text("employeeId")}) AS employee_id,
           {json_text("managerId")} AS manager_id, {json_text("manager")} AS manager,
           if({json_text("id")} IS NULL, 'user_never_logged_in', 'user_has_logged_in') AS status
    FROM {_USERS} JOIN orgs ON org_id = {json_text("orgId")})
SELECT coalesce(COLUMNS(*), '') FROM members
"""

EXPORT_MATCHING_DOCUMENTS = f"""
SELECT piece[2] AS user_id, piece[4] || '.doc' AS file_name, {json_text("label")} AS label,
       body AS exported_json
FROM {select_documents("users/*/actions/*")} WHERE contains(piece[4], 'Risk') AND body IS NOT NULL
"""

WORKFLOW_LABELS = f"""
SELECT *, (row_number() OVER (ORDER BY first_key))::INT AS list_position FROM (
    SELECT {json_text("states.main.mobileFlow.label")} AS label, count(*) AS workflows,
           min(piece[2]) AS first_key
    FROM {select_documents("globalWorkflows/*", "course_catalog")}
    WHERE NOT regexp_matches(piece[2], 'Feedback|weekdayCheckIn|tos|onboarding|top|high|shout|'
                                       || 'follow|manager|passcode|Covid|never|reports|demo')
    GROUP BY ALL)
WHERE label IS NOT NULL
"""

DOCUMENT_JSON_AUDIT = f"""
SELECT document_name, coalesce(json_valid(document_data), false) AS is_valid,
       {_normalize_json_type("json_type(if(is_valid, document_data, NULL))")} AS json_kind
FROM store_documents
"""

COLLECTION_SCHEMA_PROFILE = f"""
WITH objects AS (
    SELECT document_name, string_split(document_name, '/')[-2] AS collection_name,
           {json_object("document_data")} AS body,
           count(*) OVER (PARTITION BY collection_name) AS collection_documents
    FROM store_documents WHERE body IS NOT NULL AND contains(document_name, '/')
), members AS (
    SELECT document_name, collection_name, collection_documents, member.key AS member_name,
           arg_max({_normalize_json_type("member.type")}, member.id) AS json_kind
    FROM objects, json_each(body) AS member GROUP BY ALL)
SELECT collection_name, member_name, json_kind, count(*) AS documents, collection_documents
FROM members GROUP BY ALL
"""
