-- The trips that metrics count.
SELECT * FROM checked_trips WHERE is_valid
