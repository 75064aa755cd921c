SELECT item_color,
       coalesce(sum(qty) FILTER (source = 'transfer_in'), 0)::BIGINT AS in_qty,
       coalesce(sum(amount_lc) FILTER (source = 'transfer_in'), 0)::DECIMAL(18, 6) AS in_amt,
       coalesce(sum(qty) FILTER (source = 'transfer_out'), 0)::BIGINT AS out_qty,
       coalesce(sum(amount_lc) FILTER (source = 'transfer_out'), 0)::DECIMAL(18, 6) AS out_amt,
       in_qty + out_qty AS net_qty, (in_amt + out_amt)::DECIMAL(18, 6) AS net_amt
FROM {costed_postings}
WHERE source IN ('transfer_in', 'transfer_out') AND item_color IS NOT NULL
GROUP BY item_color
HAVING net_qty <> 0 OR net_amt <> 0
