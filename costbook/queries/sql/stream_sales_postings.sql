SELECT * FROM {post_sales}
