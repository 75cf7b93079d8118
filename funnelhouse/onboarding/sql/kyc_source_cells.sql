-- Every cell of the five sources as text, with the number of repeated rows in its table.
SELECT 'kyc_users' AS table_name, *,
       (SELECT count(*) - count(DISTINCT t) FROM kyc_users t) AS duplicate_rows
FROM (SELECT COLUMNS(*)::TEXT FROM kyc_users)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'kyc_devices', *, (SELECT count(*) - count(DISTINCT t) FROM kyc_devices t)
FROM (SELECT COLUMNS(*)::TEXT FROM kyc_devices)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'kyc_network', *, (SELECT count(*) - count(DISTINCT t) FROM kyc_network t)
FROM (SELECT COLUMNS(*)::TEXT FROM kyc_network)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'kyc_sessions', *, (SELECT count(*) - count(DISTINCT t) FROM kyc_sessions t)
FROM (SELECT COLUMNS(*)::TEXT FROM kyc_sessions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'kyc_events', *, (SELECT count(*) - count(DISTINCT t) FROM kyc_events t)
FROM (SELECT COLUMNS(*)::TEXT FROM kyc_events)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
