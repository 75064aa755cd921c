SELECT * FROM {post_receipts@hkd}
