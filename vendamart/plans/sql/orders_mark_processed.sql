-- uses: reconcile_orders
SELECT source_row, order_id, order_status, order_purchase_timestamp, rdl_is_valid,
    if(
        rdl_is_valid AND order_status = 'delivered' AND order_purchase_timestamp < '2018-01-01',
        'processed',
        'new'
    ) AS rdl_processing_status
FROM reconcile_orders
