-- Customers whose known CRM and ERP genders disagree.
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c
JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr <> 'n/a' AND d.gen <> 'n/a' AND c.cst_gndr <> d.gen
