SELECT * FROM {strike_rate_leaders_by_year}
WHERE year = 2019
ORDER BY rank, name NULLS LAST
