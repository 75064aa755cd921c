WITH got AS (
    SELECT lot_no, sum(qty)::BIGINT AS qty, sum(qty * unit_price)::DECIMAL(18, 6) AS amt
    FROM {prepare_receipts}
    WHERE ap_date = {period}
    GROUP BY lot_no
)
SELECT {period} AS ap_date, lot_no, got.qty AS ttl_qty, got.amt AS ttl_amt,
       if(allocated_all_tariff_flg = {period},
          coalesce(lot.ttl_tariff_amt - ttl_stock_tariff_amt, 0),
          {share(lot.ttl_tariff_amt, got.amt, lot.ttl_amt)})::DECIMAL(18, 6) AS ttl_tariff_amt,
       if(allocated_all_freight_flg = {period},
          coalesce(lot.ttl_freight_amt - ttl_stock_freight_amt, 0),
          {share(lot.ttl_freight_amt, got.qty, lot.ttl_qty)})::DECIMAL(18, 6) AS ttl_freight_amt
FROM got JOIN {register_lots} lot USING (lot_no) JOIN {lot_history} USING (lot_no)
