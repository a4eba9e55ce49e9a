-- Every delivery with its innings, if its over exists, and what its extras and wickets rows say about it.
SELECT d.*, o.inning_id, o.over_number,
       coalesce(d.runs_batter, 0)::BIGINT + coalesce(d.runs_extras, 0) AS runs,
       d.id IN (SELECT delivery_id FROM stored_extras WHERE extra_type = 'wides') AS wide,
       d.id NOT IN (SELECT delivery_id FROM stored_extras WHERE extra_type IN ('wides', 'noballs')) AS legal,
       (SELECT count(*) FROM stored_wickets w WHERE w.delivery_id = d.id) AS wickets
FROM stored_deliveries d
LEFT JOIN stored_overs o ON o.id = d.over_id
