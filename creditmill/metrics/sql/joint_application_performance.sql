WITH loans AS (
    SELECT if(length(issue_d) >= 4, right(issue_d, 4), 'unknown') AS issue_year, nullif(grade, '') AS grade,
        concat(*COLUMNS('^sec_app_|_joint$')) <> '' AS has_second_applicant,
        coalesce(loan_status IN ('Charged Off', 'Does not meet the credit policy. Status:Charged Off'), false)
            AS is_lost,
        list_transform([funded_amnt, annual_inc_joint, annual_inc], lambda t:
        CASE WHEN regexp_full_match(t,
            '(?i)[\s\v]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|nan|infinity)[\s\v]*')
        THEN TRY_CAST(regexp_replace(t, '(?i)^[\s\v]+|[df]?[\s\v]*$', '', 'g') AS DOUBLE) END) AS numbers
    FROM exported_loans
)
SELECT issue_year, grade, has_second_applicant, count(*) AS loans,
    sum(if(isfinite(numbers[1]), numbers[1], 0)) AS funded,
    avg(income) FILTER (income BETWEEN 0 AND 10000000) AS mean_household_income, avg(is_lost::INT) AS charge_off_rate
FROM (SELECT *, coalesce(numbers[2], numbers[3]) AS income FROM loans)
GROUP BY ALL
