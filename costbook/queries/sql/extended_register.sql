-- The register that the next month opens from.
SELECT r.* EXCLUDE (is_new),
       list_concat(
           [entry FOR entry IN given.lot_receipts IF entry.ap_date IS DISTINCT FROM {period}],
           if(a.lot_no IS NULL, [],
              [struct_pack(a.ap_date, a.ttl_qty, a.ttl_amt, a.ttl_tariff_amt, a.ttl_freight_amt)])
       ) AS lot_receipts
FROM {register_lots} r
LEFT JOIN {import_lots} given ON given.lot_no = r.lot_no
LEFT JOIN {allocate_lot_charges} a ON a.lot_no = r.lot_no
