SELECT * FROM payment_feed
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY published_at DESC, change_id DESC) = 1
    AND change_type <> 'DELETED'
