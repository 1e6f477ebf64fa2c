-- The ids of inserted rows are open, so craftsman_id is left out.
SELECT d.craftsman_id AS prior_id, craftsman_name, craftsman_email,
       CASE WHEN d.craftsman_id IS NULL THEN 'inserted'
            WHEN w.craftsman_name IS NULL THEN 'untouched'
            WHEN d.craftsman_address IS DISTINCT FROM w.craftsman_address
              OR d.craftsman_birthday IS DISTINCT FROM w.craftsman_birthday THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(action = 'untouched', d.craftsman_address, w.craftsman_address) AS craftsman_address,
       if(action = 'untouched', d.craftsman_birthday, w.craftsman_birthday) AS craftsman_birthday,
       if(action IN ('inserted', 'updated'), TIMESTAMP '2026-01-01', d.load_dttm) AS load_dttm
FROM d_craftsman AS d
FULL JOIN craftsman_winners AS w USING (craftsman_name, craftsman_email)
