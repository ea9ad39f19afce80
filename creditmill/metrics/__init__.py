"""Gold-layer credit metrics.

`loans` arguments are silver tables, and `snapshots` is the raw month-end feed. Metrics that read only `loans`
count every row; those that join it to another table count each loan once. Null and non-finite amounts are
treated as 0, and ratios are null unless the denominator is positive. String grouping keys are not normalized
and null forms its own group, so data quality issues stay visible in reports.
"""
