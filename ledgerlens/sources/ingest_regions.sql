-- The region dimension unchanged.
SELECT region_id, region_name FROM regions
