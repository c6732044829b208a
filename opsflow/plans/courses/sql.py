"""DuckDB SQL equivalents of the course queries."""

from opsflow.plans.sql import select_documents, json_integer, json_text


def _local_time(field: str) -> str:
    return f"to_timestamp({json_integer(f'{field}._seconds')}) AT TIME ZONE 'America/Los_Angeles'"


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded half up to two decimal places."""
    return f"""(sign({numerator}) * sign({denominator}) * (
        (200 * abs({numerator})::HUGEINT + abs({denominator})) // nullif(2 * abs({denominator}), 0)
    ) * 0.01)::DECIMAL(22, 2)"""


_IS_LESSON = r"""NOT regexp_matches(lesson_key, '^\.supervisor|^demo|Feedback|classCheckIn|'
    || 'studentTeacherAgreement|onboarding|top|high|kudos|follow|passcode|Covid|never')"""
_COURSE = (
    "label || if(contains(lesson_key, 'unregistered'), ' UnRegistered', '') AS course"
)

STUDENT_STATUS = f"""
SELECT piece[2] AS student_id, {json_text("fullName")} AS student_name,
       {json_text("orgId")} AS school_id, {json_text("schoolName")} AS school_name,
       {json_text("jobTitle")} AS job_title, {json_text("location")} AS location,
       {json_text("supervisor")} AS supervisor,
       to_timestamp({json_integer("lastSignedIn._seconds")}) AS last_signed_in,
       CASE WHEN last_signed_in IS NULL THEN 'Not Active'
            WHEN {json_integer("deactivatedAt._seconds")} < 1614556800 THEN 'Deactivated'
            ELSE 'Active' END AS student_status
FROM {select_documents("users/*")}
"""

ACTIVE_STUDENTS_BY_SCHOOL = f"""
SELECT school_id, school_name, count(*) AS students,
       count(*) FILTER (WHERE student_status = 'Active') AS active_students
FROM ({STUDENT_STATUS}) GROUP BY ALL
"""

LESSON_ACTIVITY = f"""
WITH workflows AS (
    SELECT *, {json_text("someField")} AS lesson_key, {json_text("label")} AS label,
           {json_integer("collectedData.context.QUIZ_RESULTS.correct")} AS correct,
           {json_integer("collectedData.context.QUIZ_RESULTS.total")} AS total
    FROM {select_documents("users/*/(history|actions)/*")})
SELECT document_name, piece[3] AS activity_kind, piece[2] AS student_id, lesson_key, {_COURSE},
       {_local_time("availableAt")} AS time_available, {_local_time("startedAt")} AS time_started,
       {_local_time("completedAt")} AS time_completed, {_rounded_ratio("correct", "total")} AS score
FROM workflows
WHERE {_IS_LESSON} AND (piece[3] = 'history' OR NOT contains(lesson_key, 'reports'))
"""

STUDENT_COURSE_COMPLETION = f"""
WITH offered AS (
    SELECT piece[2] AS lesson_key, {json_text("states.main.mobileAppFlow.label")} AS label
    FROM {select_documents("globalWorkflows/*", "course_catalog")}
), course_sizes AS (
    SELECT {_COURSE}, count(*) AS number_of_lessons FROM offered
    WHERE {_IS_LESSON} AND NOT contains(lesson_key, 'reports') GROUP BY ALL
), taken AS (
    SELECT student_id, course, school_id, school_name,
           CASE WHEN course = 'Some Course Name'
                    THEN sum(if(time_completed < TIMESTAMP '2020-11-16 10:00:00', 2, 1))::BIGINT
                WHEN school_id IS NULL THEN 0
                ELSE count(DISTINCT lesson_key) END AS completed_lessons,
           sum((score * 100)::HUGEINT) AS points, 100 * count(score) AS possible
    FROM ({LESSON_ACTIVITY}) JOIN ({STUDENT_STATUS}) USING (student_id)
    WHERE activity_kind = 'history' AND student_status = 'Active'
    GROUP BY student_id, course, school_id, school_name)
SELECT student_id, course, school_id, school_name, completed_lessons, number_of_lessons,
       {_rounded_ratio("points", "possible")} AS avg_score,
       if(completed_lessons >= number_of_lessons, 'complete', 'current_course') AS course_status
FROM taken LEFT JOIN course_sizes USING (course)
"""

SCHOOL_COURSE_COUNTS = f"""
WITH active AS (
    FROM ({STUDENT_STATUS}) WHERE student_status = 'Active'
), finished AS (
    SELECT school_id, school_name, course,
           count(*) FILTER (WHERE course_status = 'complete') AS completers
    FROM ({STUDENT_COURSE_COMPLETION}) GROUP BY ALL
), ongoing AS (
    SELECT school_id, school_name, course, count(DISTINCT student_id) AS current_students
    FROM ({LESSON_ACTIVITY}) JOIN active USING (student_id)
    WHERE activity_kind = 'actions' GROUP BY ALL
), paired AS (
    SELECT school_id, coalesce(finished.school_name, ongoing.school_name) AS school_name, course,
           completers, current_students
    FROM finished FULL JOIN ongoing USING (school_id, course))
FROM paired
LEFT JOIN (SELECT school_id, count(*) AS active_students FROM active GROUP BY ALL) USING (school_id)
"""

COURSE_PROGRESS_REPORT = f"""
WITH entries AS (
    SELECT document_name, {json_integer("seq")} AS seq, {json_integer("days")} AS days,
           {json_text("name")} AS name, {json_text("alias")} AS spelling
    FROM {select_documents("courseSequence/*", "course_catalog")} WHERE seq IS NOT NULL
), respelt AS (
    SELECT school_name, if(seq IS NULL, course, name) AS course, completers, current_students
    FROM ({SCHOOL_COURSE_COUNTS})
    LEFT JOIN (SELECT DISTINCT ON (spelling) * FROM entries ORDER BY seq, document_name)
        ON course = spelling
), chosen AS (
    SELECT DISTINCT ON (school_name) school_name, course FROM respelt
    WHERE coalesce(school_name, '') NOT IN ('Test School', 'QA Test School', 'Regression Test')
        AND coalesce(course, '') NOT IN ('Welcome to Test School', 'Introduction to QA Test School',
                                         'University of Regression Test')
    ORDER BY completers NULLS FIRST, current_students NULLS FIRST, course NULLS FIRST
), remaining AS (
    SELECT DISTINCT ON (name) name AS course,
        (SELECT first(name ORDER BY document_name) FROM entries WHERE seq = e.seq + 1)
            AS next_course,
        (SELECT count(*)::INT FROM entries WHERE seq >= e.seq) AS courses_left,
        (SELECT sum(coalesce(days, 0))::INT FROM entries WHERE seq >= e.seq) AS num_days_left
    FROM entries AS e ORDER BY seq, document_name)
FROM chosen LEFT JOIN remaining USING (course)
"""

COURSE_PROGRESS_DIGEST = rf"""
SELECT 0::BIGINT AS block_no, E'[Environment: Production]\n' AS block_text
UNION ALL
SELECT row_number() OVER (ORDER BY school_name NULLS FIRST),
       E'\t[' || coalesce(school_name, 'N/A')
       || E']\n\t\tCurrent course  : ' || coalesce(course, 'N/A')
       || E'\n\t\tNext Course     : ' || coalesce(next_course, 'N/A')
       || E'\n\t\tNum courses left: ' || coalesce(courses_left::VARCHAR, 'N/A')
       || E'\n\t\tNum days left   : ' || coalesce(num_days_left::VARCHAR, 'N/A') || E'\n'
FROM ({COURSE_PROGRESS_REPORT})
"""
