WITH counts AS (
    SELECT replace(source_topic, '_events', '') AS domain,
           CAST(source_kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count
    FROM bronze_events
    WHERE source_topic IN ('inventory_events', 'procurement_events', 'sales_events')
    GROUP BY ALL
), spans AS (
    SELECT domain, min(day) AS first_day, max(day) AS last_day FROM counts GROUP BY domain
), days AS (
    SELECT domain, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), series AS (
    SELECT d.domain, d.day, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
    FROM days d LEFT JOIN counts c USING (domain, day)
), scored AS (
    SELECT *,
           CAST(count(row_count) OVER w AS INTEGER) AS samples,
           avg(CAST(row_count AS DOUBLE)) OVER w AS baseline,
           sum(row_count) OVER w AS prev_sum
    FROM series
    WINDOW w AS (PARTITION BY domain ORDER BY day ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT domain, day, row_count, samples, baseline,
       CASE
           WHEN samples < 3 OR baseline IS NULL OR NOT baseline > 0 THEN 'NONE'
           WHEN row_count * samples * 10 <= prev_sum * 2 THEN 'CRITICAL'
           WHEN row_count * samples * 10 <= prev_sum * 5 THEN 'WARNING'
           ELSE 'OK'
       END AS severity
FROM scored
