SELECT * FROM courses WHERE title ILIKE '%основы%' ESCAPE '\'
