-- The settings once the period is opened.
WITH added AS (
    (SELECT 'period' AS kind, {period} AS ap_date, 0 AS closed
     FROM {period_settings}
     WHERE kind = 'period' AND ap_date < {period}
       AND NOT EXISTS (FROM {period_settings} WHERE kind = 'period' AND ap_date = {period})
     LIMIT 1)
    UNION ALL BY NAME
    (SELECT kind, {period} AS ap_date, rate,
            CASE kind WHEN 'tax' THEN 'TAX' END AS setting_code,
            CASE kind WHEN 'tax' THEN 'VAT' END AS setting_text
     FROM {period_settings} earlier
     WHERE kind IN ('tax', 'markup') AND ap_date < {period}
       AND NOT EXISTS (FROM {period_settings} own
                       WHERE own.kind = earlier.kind AND own.ap_date = {period}
                         AND own.rate IS NOT NULL)
     QUALIFY ap_date = max(ap_date) OVER (PARTITION BY kind))
    UNION ALL BY NAME
    (SELECT kind, {period} AS ap_date, from_currency, to_currency, rate
     FROM {period_settings}
     WHERE kind = 'exchange' AND from_currency = 'USD' AND to_currency = {currency}
       AND ap_date <= {period}
     QUALIFY ap_date = max(ap_date) OVER () AND ap_date < {period})
)
SELECT * FROM {period_settings} given
WHERE NOT EXISTS (FROM added
                  WHERE added.kind IN ('tax', 'markup')
                    AND added.kind = given.kind AND added.ap_date = given.ap_date)
UNION ALL BY NAME
SELECT * FROM added
