WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY year, gender ORDER BY winning_percentage DESC, wins DESC, name)::INT AS rank
    FROM {team_win_records}
)
SELECT now.*, earlier.rank AS previous_rank, earlier.rank - now.rank AS places_gained
FROM ranked now
LEFT JOIN ranked earlier ON earlier.name = now.name AND earlier.gender = now.gender AND earlier.year = now.year - 1
