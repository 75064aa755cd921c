-- One document table after late lines are rolled. `copy` numbers the lines that were given equal.
SELECT * REPLACE ({rolled({dated})} AS ap_date)
FROM (SELECT *, row_number() OVER (PARTITION BY given) AS copy FROM {lines} given)
