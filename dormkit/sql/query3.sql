-- The five rooms with the largest gap between their students' calendar ages
WITH spans AS (
    SELECT room, max(age_key(birthday)) - min(age_key(birthday)) AS gap
    FROM students
    GROUP BY room
)
SELECT r.name
FROM spans AS s
    INNER JOIN rooms AS r ON r.id = s.room
ORDER BY s.gap DESC, s.room
LIMIT 5;
