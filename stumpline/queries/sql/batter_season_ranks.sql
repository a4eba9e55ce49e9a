SELECT *, 100 * runs / atbat AS strike_rate,
       rank() OVER (PARTITION BY year ORDER BY strike_rate DESC NULLS FIRST)::INT AS rank
FROM {batter_totals}
