-- needs: typed_rows
-- Raw rows the panel removes, as submitted, with the reason.
SELECT source_file, period, raw_org_code AS org_code, raw_org_name AS org_name,
       raw_att_type1 AS att_type1, raw_over4hr_type1 AS over4hr_type1, reason
FROM typed_rows WHERE reason IS NOT NULL
