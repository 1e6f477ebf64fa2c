SELECT customer_id, if(bool_or(NOT fact_changed), 'known', 'new') AS kind,
       count(*) FILTER (changed) AS changed_facts, count(*) AS history_facts,
       count(DISTINCT report_period) AS history_months
FROM flagged_facts
GROUP BY customer_id
HAVING bool_or(changed)
