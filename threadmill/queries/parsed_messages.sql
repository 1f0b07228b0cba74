-- The clean messages of the conversations in a table "documents" of source_file, conversation_pos and document.
WITH laid_out AS (
    SELECT
        source_file,
        conversation_pos,
        coalesce(
            [id ->> '$' FOR id IN json_extract(document, ['id', 'conversation_id'])
                IF regexp_full_match(id, '".+"|-?\d+')][1],
            regexp_replace(parse_filename(source_file, 'forward_slash'), '(.)\.[^.]+$', '\1')
        ) AS conversation_id,
        len(document -> '$.mapping.*') > 0 AS has_nodes,
        CASE
            WHEN has_nodes THEN document -> '$.mapping.*'
            WHEN len(document -> '$.messages[*]') > 0 THEN document -> '$.messages[*]'
            ELSE document -> '$.conversation[*]'
        END AS items
    FROM documents
), picked AS (
    SELECT
        *,
        CASE WHEN has_nodes THEN item -> 'message' ELSE item END AS message,
        [message -> 'id', item -> if(has_nodes, 'id', 'message_id')] AS ids,
        CASE WHEN has_nodes THEN [message -> '$.author.role'] ELSE [item -> 'role', item -> 'author'] END AS roles,
        CASE
            WHEN NOT has_nodes AND json_type(item, 'content') = 'VARCHAR' THEN item ->> 'content'
            ELSE array_to_string(message ->> '$.content.parts[*]', chr(10))
        END AS text,
        regexp_replace(text, '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS content,
        try_cast((message -> 'create_time')::VARCHAR AS DOUBLE) AS seconds,
        regexp_extract(
            message -> 'create_time',
            '^"(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d):?(\d\d)(?::?(\d\d(?:\.\d+)?))?(?:Z|\+?(-?\d\d:\d\d))?)?"$',
            ['y', 'm', 'd', 'h', 'i', 's', 'zone']
        ) AS iso
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS input_pos FROM laid_out)
), timed AS (
    SELECT
        *,
        CASE
            WHEN seconds BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(floor(seconds)::BIGINT * 1000000 + ((seconds - floor(seconds)) * 1e6)::BIGINT)
            ELSE try_cast(
                format('{}-{}-{} {:0>2}:{:0>2}:{:0>2}', iso.y, iso.m, iso.d, iso.h, iso.i, iso.s) AS TIMESTAMP
            ) - coalesce(try_cast(iso.zone || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        END AS created_at
    FROM picked
    WHERE if(has_nodes, content, text) <> ''
), numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY source_file, conversation_pos ORDER BY coalesce(epoch_us(created_at), 0), input_pos
        ) - 1 AS order_index,
        [name ->> '$' FOR name IN roles IF name LIKE '"_%"'][1] AS given_role
    FROM timed
)
SELECT
    conversation_id,
    coalesce(
        [id ->> '$' FOR id IN ids IF regexp_full_match(id, '".+"|-?\d+')][1], conversation_id || '-' || order_index
    ) AS message_id,
    created_at,
    CASE WHEN given_role IN ('assistant', 'system', 'tool') THEN given_role ELSE 'user' END AS role,
    content,
    sha256(content) AS content_hash,
    greatest(length(content) // 4, 1) AS tokens_est,
    source_file,
    conversation_pos,
    order_index
FROM numbered
WHERE content <> ''
