WITH lines AS (
    SELECT 'store_sales' AS daybook, ap_date, sales_date AS dated, allocated_flg FROM {store_sales}
    UNION ALL SELECT 'goods_receipts', ap_date, doc_date, allocated_flg FROM {goods_receipts}
    UNION ALL SELECT 'stock_movements', ap_date, doc_date, allocated_flg FROM {stock_movements}
    UNION ALL SELECT 'stock_adjustments', ap_date, doc_date, allocated_flg FROM {stock_adjustments}
), placed AS (
    SELECT daybook, ap_date AS given, {rolled(dated)} AS booked FROM lines
), sides AS (
    SELECT *, given AS ap_date, true AS was FROM placed
    UNION ALL
    SELECT *, booked, false FROM placed
)
SELECT daybook, ap_date, count(*) FILTER (was) AS loaded,
       count(*) FILTER (NOT was AND given IS DISTINCT FROM booked) AS moved_in,
       count(*) FILTER (was AND given IS DISTINCT FROM booked) AS moved_out,
       0::BIGINT AS withdrawn, 0::BIGINT AS archived,
       count(*) FILTER (NOT was) AS live, 0::BIGINT AS unexplained
FROM sides GROUP BY daybook, ap_date
