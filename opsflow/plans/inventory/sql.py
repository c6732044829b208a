"""DuckDB SQL equivalents of the inventory queries."""

_PAGES = "(SELECT DISTINCT ON (response_id) * FROM inventory_responses)"
_LAUNCHED = "strftime(make_timestamp(epoch_us(launch_time)), '%Y-%m-%d %H:%M:%S')"
_NAMES = "[tag.tag_value FOR tag IN tags IF tag.tag_key = 'Name']"

COMPUTE_INSTANCES = f"""(
    SELECT response_id, profile_name, account_id, region_name, [r, i] AS place, unnest(instance)
    FROM {_PAGES},
         unnest(reservations) WITH ORDINALITY AS a(reservation, r),
         unnest(reservation.instances) WITH ORDINALITY AS b(instance, i)
    WHERE instance IS NOT NULL)"""

_DATABASE_INSTANCES = f"""(
    SELECT response_id, profile_name, region_name, [i] AS place, unnest(instance)
    FROM {_PAGES}, unnest(db_instances) WITH ORDINALITY AS b(instance, i)
    WHERE instance IS NOT NULL)"""

COMPUTE_INVENTORY_REPORT = f"""
SELECT profile_name, region_name,
       row_number() OVER (PARTITION BY profile_name, region_name ORDER BY
           launch_time DESC NULLS LAST, instance_id NULLS LAST, response_id, place
       ) AS list_position,
       instance_id, instance_type, key_name, launch_time, state_name, public_ip, private_ip, tags
FROM {COMPUTE_INSTANCES} WHERE state_name IN ('running', 'stopped')
"""

DATABASE_INVENTORY_REPORT = f"""
SELECT profile_name, region_name,
       row_number() OVER (PARTITION BY profile_name, region_name ORDER BY
           create_time DESC NULLS LAST, db_identifier NULLS LAST, response_id, place
       ) AS list_position,
       db_identifier, db_class, db_engine, db_status, create_time, tags
FROM {_DATABASE_INSTANCES}
"""

TAGGED_INSTANCE_SUMMARY = f"""
SELECT instance_id, coalesce({_NAMES}[-1], 'N/A') AS instance_name,
       coalesce(private_ip, 'N/A') AS private_ip, coalesce({_LAUNCHED}, 'N/A') AS launch_time,
       coalesce(state_name, 'N/A') AS status
FROM {COMPUTE_INSTANCES}
WHERE list_contains({_NAMES}, 'STAGE-CoreServer-AS')
    AND list_contains(tags, {{'tag_key': 'env', 'tag_value': 'stage'}})
"""

INSTANCES_BY_NAME_PREFIX = f"""
SELECT profile_name, region_name, {_NAMES}[1] AS instance_name, instance_id, instance_type,
       state_name, public_ip, private_ip
FROM {COMPUTE_INSTANCES}
WHERE list_bool_or([starts_with(name, 'STAGE-CoreServer-') FOR name IN {_NAMES}])
"""

INSTANCE_LISTING_LINES = f"""
SELECT profile_name, array_to_string([
           coalesce(part, 'None')
           FOR part IN [{_LAUNCHED} || '+00:00', instance_type, key_name, instance_id, region_name]
       ], ' | ') AS listing_line
FROM {COMPUTE_INSTANCES}
"""

RESOURCE_TAG_COVERAGE = f"""
WITH listed AS (
    SELECT profile_name, region_name, 'compute' AS resource_type, instance_id AS id, response_id,
           place, tags
    FROM {COMPUTE_INSTANCES}
    UNION ALL
    SELECT profile_name, region_name, 'database', db_identifier, response_id, place, tags
    FROM {_DATABASE_INSTANCES}
), latest AS (
    FROM listed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_name, region_name, resource_type, id
                               ORDER BY response_id DESC, place DESC) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY profile_name, resource_type) AS resources FROM latest
), last_values AS (
    SELECT profile_name, region_name, resource_type, id, resources, tag.tag_key,
           nullif(last(tag.tag_value ORDER BY n), '') AS content
    FROM sized, unnest(tags) WITH ORDINALITY AS t(tag, n)
    WHERE tag.tag_key IS NOT NULL GROUP BY ALL)
SELECT profile_name, resource_type, tag_key, count(content) AS tagged,
       count(DISTINCT content) AS distinct_values, resources
FROM last_values GROUP BY ALL
"""
