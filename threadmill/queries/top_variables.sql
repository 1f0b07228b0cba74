-- The ten most frequent variable names.
-- uses: signals
SELECT
    signal_name AS var_name,
    count(*) AS variable_count,
    rank() OVER (ORDER BY count(*) DESC, min(signal_no)) AS name_rank
FROM signals
WHERE kind = 'variable'
GROUP BY signal_name
QUALIFY name_rank <= 10
