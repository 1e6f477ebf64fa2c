SELECT DISTINCT * EXCLUDE (feed_seq, received_at) FROM order_feed
