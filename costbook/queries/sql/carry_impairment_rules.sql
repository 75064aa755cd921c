SELECT DISTINCT * REPLACE ({period} AS ap_date)
FROM {impairment_rules}
WHERE ap_date = (SELECT max(ap_date) FROM {impairment_rules} WHERE ap_date <= {period})
