-- uses: reconcile_payments
-- The payment dimension without its surrogate key.
SELECT DISTINCT payment_type, payment_installments,
    CASE WHEN coalesce(payment_installments > 12, true) THEN 'Long Term'
        WHEN payment_installments > 6 THEN 'Medium Term'
        ELSE if(payment_installments = 1, 'Cash/Single Payment', 'Short Term')
    END AS installment_category
FROM reconcile_payments
WHERE payment_type IS NOT NULL
