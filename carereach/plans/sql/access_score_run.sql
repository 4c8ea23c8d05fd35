-- replace clean_facilities by clean_delivered_register
-- replace clean_activity by clean_delivered_activity
SELECT * FROM district_metrics
