SELECT 'student:' || student_id AS key,
       json_object('student_id', student_id, 'full_name', full_name, 'code', code, 'group_id', group_id)::VARCHAR AS value
FROM students
