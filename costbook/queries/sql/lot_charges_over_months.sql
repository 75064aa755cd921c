SELECT * FROM {lot_charges_to_date@first}
UNION ALL SELECT * FROM {lot_charges_to_date@second}
UNION ALL SELECT * FROM {lot_charges_to_date@third}
