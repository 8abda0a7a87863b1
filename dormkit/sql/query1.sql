-- How many students live in each occupied room, by room id
WITH occupied AS (
    SELECT room, count(*) AS students_amount FROM students GROUP BY room
)
SELECT r.name, o.students_amount
FROM occupied AS o
    INNER JOIN rooms AS r ON r.id = o.room
ORDER BY o.room;
