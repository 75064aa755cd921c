SELECT * EXCLUDE (source) FROM {costed_postings}
