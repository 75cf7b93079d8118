-- The default instant that all definitions describe.
SELECT TIMESTAMP '2026-05-20 03:00:00' AS as_of
