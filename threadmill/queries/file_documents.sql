-- The conversations of all sound export files. A note is spelled as a conversation of one message.
WITH decoded AS (
    SELECT path, try(decode(content)) AS text
    FROM export_files
    WHERE parse_filename(path, 'forward_slash') <> 'labels.json'
), listed AS (
    SELECT
        path,
        CASE
            WHEN path NOT ILIKE '%.json'
                THEN [to_json({messages: [{content: regexp_replace(text, '\r\n?', chr(10), 'g')}]})]
            WHEN NOT json_valid(text) THEN NULL
            WHEN json_type(text) = 'ARRAY' THEN text -> '$[*]'
            ELSE [text::JSON]
        END AS documents
    FROM decoded
)
SELECT path AS source_file, unnest(range(len(documents))) AS conversation_pos, unnest(documents) AS document
FROM listed
WHERE len([one FOR one IN documents IF json_type(one) <> 'OBJECT']) = 0
