"""DuckDB SQL equivalents of the project queries."""

from opsflow.plans.sql import strict_date

_START = "[f.field_value FOR f IN custom_fields IF f.field_name = 'Start date'][1]"

EPIC_TASK_ROWS = f"""
WITH issues AS (
    SELECT *, {strict_date(_START)} AS starts, {strict_date("due_date")} AS due FROM tracker_issues
), epics AS (
    FROM issues
    WHERE project_key IN ('SCRUM', 'ACME') AND issue_type = 'Epic' AND status_name <> 'Done'
), members AS (
    SELECT issue_key AS project, issue_key AS task, 'epic' AS membership FROM epics
    UNION ALL SELECT parent_key, issue_key, 'child' FROM issues
    UNION ALL SELECT issue_key, unnest(issue_links).inward_key, 'link' FROM epics)
SELECT project, task, membership, coalesce(e.starts, e.due) AS project_start,
       e.due AS project_finish, t.starts AS task_start, coalesce(t.due, e.due) AS task_finish,
       '<a href="https://tracker.example/browse/' || task || '">' || t.issue_type || ': '
           || t.summary AS label,
       CASE WHEN task_start IS NULL THEN 'no_start' WHEN task_finish IS NULL THEN 'no_due' END
           AS reject_reason
FROM members JOIN epics AS e ON project = e.issue_key JOIN issues AS t ON task = t.issue_key
"""

PROJECT_TIMELINE = f"""
WITH accepted AS (
    SELECT r.*, if(task = project, 0, percent_done) AS starting
    FROM ({EPIC_TASK_ROWS}) AS r JOIN tracker_issues ON task = issue_key
    WHERE reject_reason IS NULL
), means AS (
    SELECT project AS task, round(avg(starting))::INT AS mean FROM accepted
    WHERE accepted.task <> project GROUP BY project
), first_pass AS (
    SELECT *, coalesce(mean, starting) AS so_far FROM accepted LEFT JOIN means USING (task)
), second_pass AS (
    SELECT *, if(task IN (SELECT task FROM first_pass WHERE task = project AND so_far = 0),
                 0, so_far) AS task_percent
    FROM first_pass)
SELECT project,
       (row_number() OVER (PARTITION BY project ORDER BY task <> project, task))::INT AS row_num,
       task, project_start, project_finish, task_start, task_finish, label, task_percent,
       max(task_percent) FILTER (WHERE task = project) OVER (PARTITION BY project)
           AS project_percent
FROM second_pass
"""

TIMELINE_SERIES = f"""
SELECT project, count(*)::INT AS task_count, list({{
           'name': if(task = project, task, task || ' - ' || issue_type || ': ' || summary),
           'id': task,
           'parent': nullif(project, task),
           'owner': owner_name,
           'start_date': task_start,
           'end_date': task_finish,
           'completed': (task_percent * 0.01)::DECIMAL(12, 2)
       }} ORDER BY row_num) AS tasks
FROM ({PROJECT_TIMELINE}) JOIN tracker_issues ON task = issue_key GROUP BY project
"""

ISSUE_TREE_ROLLUP = """
WITH RECURSIVE rooted AS (
    SELECT issue_key, [issue_key] AS lineage FROM tracker_issues
    WHERE parent_key IS NULL OR parent_key NOT IN (SELECT issue_key FROM tracker_issues)
    UNION ALL
    SELECT child.issue_key, list_append(lineage, child.issue_key)
    FROM rooted JOIN tracker_issues AS child ON child.parent_key = rooted.issue_key
), below AS (
    SELECT unnest(lineage) AS ancestor,
           CASE WHEN NOT EXISTS (FROM tracker_issues AS c WHERE c.parent_key = rooted.issue_key)
                THEN percent_done END AS leaf_value
    FROM rooted JOIN tracker_issues USING (issue_key)
), totals AS (
    SELECT ancestor AS issue_key, count(*) - 1 AS descendants, avg(leaf_value) AS leaf_percent
    FROM below GROUP BY ALL)
SELECT issue_key, lineage[1] AS root_key, (len(lineage) - 1)::INT AS depth, descendants,
       leaf_percent
FROM tracker_issues LEFT JOIN rooted USING (issue_key) LEFT JOIN totals USING (issue_key)
"""

EPIC_BLOCKER_CLOSURE = """
WITH RECURSIVE blocks AS (
    SELECT issue_key AS blocked, link.inward_key AS blocker
    FROM tracker_issues, unnest(issue_links) AS l(link) WHERE link.link_type = 'Blocks'
), chains(epic_key, blocker_key, steps) USING KEY (epic_key, blocker_key) AS (
    SELECT issue_key, issue_key, 0 FROM tracker_issues
    WHERE issue_type = 'Epic' AND status_name <> 'Done'
    UNION ALL
    SELECT DISTINCT c.epic_key, blocker, c.steps + 1
    FROM chains AS c JOIN blocks ON blocked = c.blocker_key
    ANTI JOIN recurring.chains AS seen ON seen.epic_key = c.epic_key AND seen.blocker_key = blocker
    WHERE blocker IS NOT NULL)
SELECT epic_key, blocker_key, steps, status_name <> 'Done' AS blocker_open
FROM chains JOIN tracker_issues ON issue_key = blocker_key WHERE steps > 0
"""
