WITH batches AS (
    SELECT _batch_id, min(_ingested_at) AS ingested_at, count(*) AS delivered_rows,
        count(DISTINCT update_id) AS updates,
        count(DISTINCT update_id) FILTER (_ingested_at > exported_at + INTERVAL 168 HOUR) AS late_updates,
        count(DISTINCT update_id) FILTER (loan_status IS NULL) AS null_statuses,
        max(exported_at) AS newest_export
    FROM loan_updates
    GROUP BY _batch_id
)
SELECT *, if(count(*) OVER before = 4, avg(updates) OVER before, NULL) AS usual_updates,
    updates < usual_updates / 2 OR updates > usual_updates * 1.5 AS volume_alert
FROM batches
WINDOW before AS (ORDER BY ingested_at, _batch_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
