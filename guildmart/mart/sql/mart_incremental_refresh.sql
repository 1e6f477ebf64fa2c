SELECT *, customer_id IN (SELECT customer_id FROM flagged_facts WHERE changed) AS refreshed
FROM customer_mart
