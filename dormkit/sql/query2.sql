-- The five rooms whose students have the lowest mean calendar age
WITH ages AS (
    SELECT room, CAST(sum(CAST(age_key(birthday) AS DECIMAL(20, 0))) AS DOUBLE) / count(*) AS mean_key
    FROM students
    GROUP BY room
)
SELECT r.name
FROM ages AS a
    INNER JOIN rooms AS r ON r.id = a.room
ORDER BY a.mean_key, a.room
LIMIT 5;
