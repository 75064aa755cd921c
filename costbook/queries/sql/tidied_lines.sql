-- The rolled lines, with those in an open period or in none freed of doubles and tidied.
SELECT * REPLACE ({edits}), open AND ({untidy}) AS corrected
FROM (
    SELECT *, l AS was, ap_date IS NULL OR EXISTS (
        FROM {opened_settings@first} p
        WHERE p.kind = 'period' AND p.closed <> 1 AND p.ap_date = l.ap_date) AS open
    FROM {rolled_lines} l
)
WHERE copy = 1 OR NOT open
