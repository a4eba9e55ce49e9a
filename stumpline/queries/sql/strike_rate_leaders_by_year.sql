SELECT * FROM {batter_season_ranks}
QUALIFY row_number() OVER (PARTITION BY year ORDER BY rank, name NULLS LAST) <= 20
