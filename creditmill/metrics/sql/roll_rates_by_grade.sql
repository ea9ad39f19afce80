SELECT grade, earlier.bucket AS from_bucket, count(*) AS moves, avg((later.stage = 'paid_off')::INT) AS payoff_rate,
    avg((later.stage <> 'paid_off' AND later.severity > earlier.severity)::INT) AS worse_rate,
    avg((later.stage <> 'paid_off' AND later.severity = earlier.severity)::INT) AS same_rate,
    avg((later.stage <> 'paid_off' AND later.severity < earlier.severity)::INT) AS better_rate
FROM month_pairs LEFT JOIN book_loans USING (id)
WHERE earlier.is_open AND later.bucket <> 'unknown'
GROUP BY ALL
