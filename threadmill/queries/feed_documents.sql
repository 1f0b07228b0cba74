-- The lines of the feed that are JSON objects, each once.
SELECT DISTINCT source_file, line_id AS conversation_pos, payload AS document
FROM export_lines
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
