from ($silver_order_lines) where invoice_ts is not null
