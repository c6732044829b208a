-- Each school's students, and how many of them are active at the instant :as_of.
SELECT
    school_id,
    school_name,
    count(*) AS students,
    count_if(
        last_signed_in IS NOT NULL AND (deactivated_at IS NULL OR deactivated_at >= :as_of)
    ) AS active_students
FROM IDENTIFIER(:students)
GROUP BY school_id, school_name
