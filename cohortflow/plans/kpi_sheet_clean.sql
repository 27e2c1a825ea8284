SELECT CAST(CASE WHEN regexp_matches(trim(user_time), '^\d{1,2}/\d{1,2}/\d{2}$')
                 THEN try_strptime(trim(user_time), '%m/%d/%y') END AS DATE) AS user_time,
       TRY_CAST(trim(regexp_replace(trim(transform_rate), '%$', '')) AS DOUBLE) AS transform_rate,
       TRY_CAST(trim(regexp_replace(trim(churn_rate), '%$', '')) AS DOUBLE) AS churn_rate
FROM kpi_sheet
WHERE NOT (COALESCE(trim(user_time), '') = '' AND COALESCE(trim(transform_rate), '') = '' AND COALESCE(trim(churn_rate), '') = '')
