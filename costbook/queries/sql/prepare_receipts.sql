SELECT r.ap_date, doc_date, warehouse_code AS location_code, r.item_code, color_code, qty,
       unit_price, style.vendor_currency AS currency, asn_invoice_no, link.lot_no
FROM {document_lines} r
LEFT JOIN (
    SELECT * FROM {item_master}
    WHERE vendor_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code
        ORDER BY vendor_account_number DESC, vendor_currency DESC NULLS LAST) = 1
) style ON style.item_code = r.item_code
LEFT JOIN (
    SELECT * FROM {lot_links}
    WHERE kind = 'po'
    QUALIFY row_number() OVER (
        PARTITION BY doc_no ORDER BY ap_date DESC NULLS LAST, lot_no DESC NULLS LAST) = 1
) link ON link.doc_no = r.asn_invoice_no
WHERE doc_kind = 'receipt' AND reason IS NULL AND r.ap_date IS NOT NULL
