-- The deliveries of matches with a format, each with the phase of the innings in which it was bowled.
SELECT *,
       CASE WHEN over_number IS NULL OR overs IS NULL OR overs <= 0 THEN 'unknown'
            WHEN 10 * over_number::BIGINT < 3 * overs::BIGINT THEN 'opening'
            WHEN 10 * over_number::BIGINT < 8 * overs::BIGINT THEN 'middle'
            ELSE 'closing' END AS phase
FROM {match_balls}
WHERE match_type IS NOT NULL
