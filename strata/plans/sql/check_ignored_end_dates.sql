-- Source product rows with an end date that are nevertheless the last version.
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_end_dt AS DATE) AS source_end_date
FROM (
    SELECT *, lead(prd_start_dt) OVER (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                 prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
    ) AS next_start
    FROM crm_prd_info
) versions
WHERE prd_end_dt IS NOT NULL AND next_start IS NULL
