WITH claims AS (
    SELECT specialty_name, date_trunc('month', claim_date)::DATE AS month_start, allowed_amount
    FROM billing JOIN $attributed_encounters USING (encounter_id)
    WHERE claim_date IS NOT NULL
), months AS (
    SELECT specialty_name,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM claims))::DATE
               AS month_start
    FROM (SELECT DISTINCT specialty_name FROM claims)
), filled AS (
    SELECT specialty_name, month_start, ifnull(sum(allowed_amount), 0) AS allowed_amount
    FROM (FROM claims UNION ALL BY NAME FROM months)
    GROUP BY specialty_name, month_start
)
SELECT *, lag(allowed_amount) OVER history AS previous_month_amount,
       lag(allowed_amount, 12) OVER history AS previous_year_amount,
       sum(allowed_amount) OVER (PARTITION BY specialty_name, year(month_start) ORDER BY month_start)
           AS year_to_date_amount,
       100 * (allowed_amount - previous_month_amount)::DOUBLE / nullif(abs(previous_month_amount), 0) AS change_pct
FROM filled
WINDOW history AS (PARTITION BY specialty_name ORDER BY month_start)
