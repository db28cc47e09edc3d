-- Per delivered id: first delivery, number of deliveries, and whether it was redelivered.
-- Written for DuckDB over the raw tables.
SELECT id, min(deliveryTime) AS firstDelivery, count(*) AS deliveries, count(*) > 1 AS redelivered
FROM submit_intake GROUP BY id
