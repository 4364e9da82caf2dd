-- eligibility_audit: result statement over the input tables (DuckDB).
SELECT b.RegionID, b.State, b.Metro, b.months_observed,
       CASE WHEN b.metro_ok THEN coalesce(m.members, 0) END AS metro_members,
       CASE WHEN NOT b.state_ok THEN 'state' WHEN NOT b.metro_ok THEN 'metro_blank'
            WHEN NOT b.history_ok THEN 'short_history' WHEN coalesce(m.members, 0) < 3 THEN 'small_metro'
            ELSE 'eligible' END AS reason
FROM base b LEFT JOIN metro_members m ON b.Metro = m.Metro
