-- The weather mart.
SELECT * FROM mart
