-- needs: revised_submission_changes
-- Per code: months reported by several files, months whose breaches changed, net change.
SELECT org_code, count(*) AS revised_months, count_if(delta <> 0) AS changed_months, sum(delta) AS net_breach_change
FROM revised_submission_changes GROUP BY org_code
