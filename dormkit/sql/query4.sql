-- Rooms in which exactly two different values of sex occur
WITH kinds AS (
    SELECT DISTINCT room, sex FROM students WHERE sex IS NOT NULL
), paired AS (
    SELECT room FROM kinds GROUP BY room HAVING count(*) = 2
)
SELECT r.name
FROM rooms AS r
    INNER JOIN paired AS p ON p.room = r.id;
