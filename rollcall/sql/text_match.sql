-- Materials sharing a whole lower-cased token with 'введение'.
SELECT * FROM materials
WHERE list_contains(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+'), 'введение')
