-- Per day of collection, the posts whose long text is missing, and the longest wait for one.
SELECT collected_at::date AS collection_date, count(*) AS post_count,
       count(*) - count(fetched_at) AS never_fetched,
       count(fetched_at) - count(full_text) AS fetched_blank,
       floor(max(epoch_us(fetched_at) - epoch_us(collected_at)) / 1e6)::bigint AS max_wait_seconds
FROM (SELECT DISTINCT * FROM posts)
LEFT JOIN (SELECT DISTINCT * FROM post_details) USING (post_id)
GROUP BY ALL
