-- The events of each type, ranked by first appearance.
-- uses: signals
SELECT signal_name AS event_type, count(*) AS event_count, rank() OVER (ORDER BY min(signal_no)) AS first_seen_rank
FROM signals
WHERE kind = 'event'
GROUP BY signal_name
