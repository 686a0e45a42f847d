-- Row count of every audit table, 0 when empty.
SELECT 'audit_cross_day' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_cross_day}
)) AS n_rows
UNION ALL
SELECT 'audit_unmatched_ports' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_unmatched_ports}
)) AS n_rows
UNION ALL
SELECT 'audit_duplicate_rows' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_duplicate_rows}
)) AS n_rows
UNION ALL
SELECT 'audit_duplicate_transactions' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_duplicate_transactions}
)) AS n_rows
UNION ALL
SELECT 'audit_multi_port' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_multi_port}
)) AS n_rows
UNION ALL
SELECT 'audit_multi_sts' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_multi_sts}
)) AS n_rows
UNION ALL
SELECT 'audit_repeated_supplier' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@audit_repeated_supplier}
)) AS n_rows
UNION ALL
SELECT 'check_supplier_counts' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@check_supplier_counts}
)) AS n_rows
UNION ALL
SELECT 'check_last_sts' AS audit, (SELECT CAST(count(*) AS BIGINT) FROM (
{@check_last_sts}
)) AS n_rows
