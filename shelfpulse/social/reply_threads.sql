-- Every post with the root, depth and size of its conversation.
WITH RECURSIVE nodes AS (SELECT DISTINCT post_id, reply_to_id FROM posts),
placed(post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0 FROM nodes n ANTI JOIN nodes p ON p.post_id = n.reply_to_id
    UNION ALL
    SELECT n.post_id, root_id, depth + 1 FROM nodes n JOIN placed p ON p.post_id = n.reply_to_id
),
sizes AS (SELECT root_id, count(*) AS thread_size FROM placed GROUP BY root_id)
SELECT post_id, root_id, depth, thread_size
FROM nodes LEFT JOIN placed USING (post_id) LEFT JOIN sizes USING (root_id)
