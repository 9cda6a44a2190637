-- Cleansed ERP demographics: NAS prefix removed, future birthdates nulled, gender standardised.
SELECT
    CASE WHEN starts_with(upper(cid), 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '{as_of_date}' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         ELSE 'n/a' END AS gen,
    TIMESTAMP '{as_of}' AS dwh_create_date
FROM erp_cust_az12
