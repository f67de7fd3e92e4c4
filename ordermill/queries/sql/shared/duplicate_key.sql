invoice_no, stock_code, invoice_ts, quantity, unit_price, customer_id
