-- The clean messages of every snapshot in the feed.
-- uses: documents=feed_documents parsed_messages
SELECT * FROM parsed_messages
