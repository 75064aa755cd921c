SELECT h.*,
       coalesce(a.ttl_qty, 0) AS allocated_qty,
       coalesce(a.ttl_amt, 0) AS allocated_amt,
       if(allocated_all_tariff_flg = {period} AND r.ttl_tariff_amt IS NULL,
          NULL, coalesce(a.ttl_tariff_amt, 0)) AS allocated_tariff_amt,
       if(allocated_all_freight_flg = {period} AND r.ttl_freight_amt IS NULL,
          NULL, coalesce(a.ttl_freight_amt, 0)) AS allocated_freight_amt
FROM {lot_history} h
JOIN {allocate_lot_charges} a USING (lot_no)
JOIN {register_lots} r USING (lot_no)
