-- Each conversation's last value of every variable.
-- uses: signals
SELECT
    conversation_id,
    signal_name AS var_name,
    last(signal_value ORDER BY signal_no) AS var_value,
    last(message_id ORDER BY signal_no) AS message_id,
    make_timestamp(epoch_us(last(created_at ORDER BY signal_no))) AS created_at,
    count(*) AS mention_count,
    count(DISTINCT signal_value) AS distinct_values
FROM signals
WHERE kind = 'variable'
GROUP BY conversation_id, signal_name
