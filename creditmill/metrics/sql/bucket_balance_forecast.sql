WITH RECURSIVE shares AS (
    SELECT earlier.addr_state AS state, earlier.stage AS origin, later.stage AS destination,
        count(*) / sum(count(*)) OVER (PARTITION BY earlier.addr_state, earlier.stage) AS share
    FROM month_pairs
    WHERE earlier.is_open AND later.stage <> 'unknown'
    GROUP BY earlier.addr_state, earlier.stage, later.stage
), latest AS (
    SELECT *, unnest(['current', 'late_early', 'late_late', 'default', 'charged_off', 'paid_off']) AS shown
    FROM month_ends
    WHERE month = (SELECT max(month) FROM month_ends) AND stage <> 'unknown'
), forecast AS (
    SELECT addr_state, 0 AS months_ahead, shown AS stage, sum(if(is_open AND latest.stage = shown, owed, 0)) AS balance
    FROM latest
    GROUP BY addr_state, shown
    UNION ALL
    SELECT addr_state, months_ahead + 1, flow.stage, sum(flow.balance)
    FROM (
        SELECT addr_state, months_ahead, unnest([
            {'stage': stage, 'balance': 0},
            {'stage': coalesce(destination, stage), 'balance': balance * coalesce(share, 1)}]) AS flow
        FROM forecast LEFT JOIN shares ON state IS NOT DISTINCT FROM addr_state AND origin = stage
        WHERE months_ahead < 36
    )
    GROUP BY ALL
)
SELECT * FROM forecast
