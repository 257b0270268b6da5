SELECT *,
       if(claim_status IN ('OPEN', 'REOPENED'), DATE '2026-10-04' - report_date, NULL)::INT
           AS days_open,
       coalesce(days_open > 30, false) AS unresolved_flag
FROM claims
