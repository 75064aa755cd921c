WITH moved AS (
    SELECT *, left(warehouse_code, 4) AS store_code,
           CASE WHEN doc_kind IN ('sale', 'transfer') THEN -qty
                WHEN doc_kind <> 'special' THEN qty
                WHEN move_type IN ('SPECIAL INPUTS', 'INVENTORY DISCREPANC') THEN qty
                WHEN move_type = 'SPECIAL OUTPUTS' THEN -qty END AS units
    FROM {disputed_versions}
    UNION ALL
    SELECT *, left(recipient_warehouse, 4), qty FROM {disputed_versions} WHERE doc_kind = 'transfer'
), book AS (
    SELECT item_color AS sku, sum(qty) AS held, coalesce(sum(amount), 0) AS worth
    FROM {stock_balances} WHERE kind = 'book' AND ap_date = {period} - INTERVAL 1 MONTH GROUP BY ALL
), styles AS (
    FROM {item_master} WHERE vendor_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code
        ORDER BY vendor_account_number DESC, vendor_currency DESC NULLS LAST) = 1
), valued AS (
    SELECT m.*, CASE WHEN doc_kind LIKE '%adjustment' THEN amount
                     WHEN doc_kind = 'receipt' THEN {share(qty * unit_price, x.rate, 1)}
                     WHEN held > 0 THEN units * {share(worth, 1, held)} END AS value
    FROM moved m
    LEFT JOIN book USING (sku)
    LEFT JOIN styles s ON s.item_code = m.item_code
    LEFT JOIN (FROM {open_periods} WHERE kind = 'exchange' AND to_currency = {currency}) x
        ON x.ap_date = m.stored_period AND x.from_currency = s.vendor_currency
    WHERE sku IS NOT NULL AND store_code IN (
        SELECT warehouse_code FROM {warehouse_master} WHERE store_type IS NOT NULL)
)
SELECT line_id, if(doc_kind LIKE 'receipt%', 'receipt_adjustment', 'inventory_adjustment') AS kind,
       {period} AS ap_date, store_code, sku AS item_color,
       coalesce(sum(sign * units), 0)::BIGINT AS qty,
       coalesce(sum(sign * value), 0)::DECIMAL(18, 6) AS amount
FROM valued GROUP BY 1, 2, 4, 5
HAVING sum(sign * units) <> 0 OR sum(sign * value) <> 0
