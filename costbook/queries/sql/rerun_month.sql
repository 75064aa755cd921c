SELECT * FROM {close_store_inventory@after_reset}
