WITH signed AS (
    SELECT l.*,
           CASE WHEN doc_kind IN ('receipt', 'receipt_adjustment', 'inventory_adjustment') THEN 1
                WHEN doc_kind = 'sale' THEN if(l.warehouse_code IS NOT NULL AND qty <> 0, -1, NULL)
                WHEN coalesce(trim(l.warehouse_code, ' '), '') = '' THEN NULL
                WHEN doc_kind = 'transfer' THEN -1
                WHEN doc_kind <> 'special' THEN NULL
                WHEN move_type IN ('SPECIAL INPUTS', 'INVENTORY DISCREPANC') THEN 1
                WHEN move_type = 'SPECIAL OUTPUTS' THEN -1 END AS own_sign,
           coalesce(doc_kind = 'transfer' AND trim(recipient_warehouse, ' ') <> '', false) AS sent,
           own_sign IS NOT NULL AND here.store_type IS NOT NULL AND reason IS NULL AS kept_here,
           sent AND there.store_type IS NOT NULL AND reason IS NULL AS kept_there
    FROM {document_lines} l
    LEFT JOIN {warehouse_master} here ON here.warehouse_code = left(l.warehouse_code, 4)
    LEFT JOIN {warehouse_master} there ON there.warehouse_code = left(recipient_warehouse, 4)
    WHERE ap_date = {period}
)
SELECT doc_kind, ap_date, doc_date, warehouse_code, item_color, qty,
       if(reason IS NULL, 1, allocated_flg) AS allocated_flg,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN own_sign IS NULL AND NOT sent THEN 'skipped'
            WHEN NOT (kept_here OR kept_there) THEN 'dropped'
            WHEN doc_kind = 'transfer' AND kept_here <> kept_there THEN 'one_leg'
            ELSE 'in_ledger' END AS outcome,
       coalesce(qty, 0) * (if(kept_here, own_sign, 0) + kept_there::INT) AS ledger_qty
FROM signed
