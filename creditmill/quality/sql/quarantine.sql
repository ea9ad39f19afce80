SELECT DISTINCT update_id, id, _batch_id, concat_ws(',',
    if(issue_d_parsed IS NULL, 'bad_issue_d', NULL),
    if(delinquency_bucket = 'unknown', 'bad_status', NULL),
    if(term_months IN (36, 60), NULL, 'bad_term'),
    if(isfinite(funded_amnt) AND funded_amnt > 0, NULL, 'bad_amount'),
    if(isfinite(out_prncp) AND out_prncp >= 0, NULL, 'bad_balance'),
    if(last_pymnt_d_parsed < issue_d_parsed, 'paid_before_issue', NULL)) AS failed_rules
FROM cleaned_versions
WHERE update_id IS NOT NULL AND failed_rules <> ''
