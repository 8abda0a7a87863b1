-- Head count for every room and value of sex, largest first within a room
WITH heads AS (
    SELECT room, sex, count(*) AS students_amount FROM students GROUP BY room, sex
)
SELECT h.room AS room_id, r.name, h.sex, h.students_amount
FROM heads AS h
    INNER JOIN rooms AS r ON r.id = h.room
ORDER BY h.room, h.students_amount DESC, h.sex;
