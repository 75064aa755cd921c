SELECT min(ap_date) FROM {period_settings}
WHERE kind = 'period' AND closed <> 1 AND ap_date >= {period}
