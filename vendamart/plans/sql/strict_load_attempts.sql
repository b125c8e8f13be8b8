-- uses: keyed_source_rows
-- The attempts of a strict load, without their error messages.
WITH sources AS (
    SELECT 'Load to rdl.' || table_name AS process_name, count(source_row) AS offered,
        count(DISTINCT key) AS kept
    FROM unnest(
        ['orders', 'customers', 'products', 'sellers', 'reviews', 'order_items', 'payments']
    ) AS targets (table_name)
    LEFT JOIN keyed_source_rows USING (table_name)
    GROUP BY table_name
)
SELECT process_name, if(offered = kept, 1, 2) AS attempt, 'load' AS process_type,
    'completed' AS status, kept AS records_processed, offered - kept AS records_rejected
FROM sources
UNION ALL
SELECT process_name, 1, 'load', 'failed', 0, 0 FROM sources WHERE offered > kept
