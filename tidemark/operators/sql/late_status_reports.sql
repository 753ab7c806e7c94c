WITH r AS (SELECT DISTINCT ON (report_id) * FROM status_reports ORDER BY report_id),
s AS (SELECT *, max(updated_at) OVER (ORDER BY received_at, report_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM r)
SELECT report_id, partition_id, updated_at, received_at,
       ((epoch_us(seen) - epoch_us(updated_at)) // 1000000)::BIGINT AS lateness_seconds
FROM s WHERE updated_at < seen - INTERVAL 1 HOUR
