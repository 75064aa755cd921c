SELECT * EXCLUDE (source) FROM {all_postings} WHERE store_type IS NOT NULL
