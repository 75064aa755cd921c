SELECT a.*,
       (ttl_stock_tariff_amt + coalesce(ttl_tariff_amt, 0))::DECIMAL(18, 6) AS tariff_to_date,
       (ttl_stock_freight_amt + coalesce(ttl_freight_amt, 0))::DECIMAL(18, 6) AS freight_to_date
FROM {allocate_lot_charges} a JOIN {lot_history} USING (lot_no)
