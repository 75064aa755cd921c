SELECT store_code, source, count(*) AS row_count, coalesce(sum(qty), 0)::BIGINT AS qty,
       coalesce(sum(amount_lc), 0) AS amount_lc, coalesce(sum(sales_net_amt), 0) AS sales_net_amt
FROM {all_postings}
WHERE store_type IS NULL
GROUP BY store_code, source
