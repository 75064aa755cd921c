WITH booked AS (
    SELECT store_type, brand, fn_season, sum(ttl_cost) AS cost, sum(ttl_impair_amt) AS amt
    FROM {impairment_bookings}
    WHERE ap_date = {period} - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT {period} AS ap_date, coalesce(b.store_type, s.store_type) AS store_type,
       coalesce(b.brand, s.brand) AS brand, coalesce(b.fn_season, s.fn_season) AS fn_season,
       coalesce(cost, 0) AS opening_cost, coalesce(ttl_cost, 0)::DECIMAL(38, 6) AS closing_cost,
       coalesce(amt, 0) AS opening_amt,
       greatest(coalesce(ttl_impair_amt, 0) - opening_amt, 0) AS charge_amt,
       greatest(opening_amt - coalesce(ttl_impair_amt, 0), 0) AS release_amt,
       opening_amt + charge_amt - release_amt AS closing_amt
FROM booked b
FULL JOIN {impairment_summary} s
    ON b.store_type IS NOT DISTINCT FROM s.store_type AND b.brand IS NOT DISTINCT FROM s.brand
   AND b.fn_season IS NOT DISTINCT FROM s.fn_season
