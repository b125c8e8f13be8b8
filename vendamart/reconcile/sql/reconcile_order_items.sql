-- uses: measured_items
SELECT * EXCLUDE (freight_share), TRY_CAST(freight_share AS DECIMAL(8, 2)) AS rdl_freight_percentage
FROM measured_items
