SELECT d.id AS delivery_id, d.runs_extras, count(x.id) AS extras_rows, coalesce(sum(x.count), 0)::BIGINT AS itemised,
       coalesce(d.runs_extras, 0) - itemised AS difference
FROM stored_deliveries d LEFT JOIN stored_extras x ON x.delivery_id = d.id
GROUP BY d.id, d.runs_extras
HAVING difference <> 0
