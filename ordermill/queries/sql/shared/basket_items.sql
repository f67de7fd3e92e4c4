select distinct invoice_no, stock_code from ($silver_order_lines) where line_type = 'sale' and invoice_no is not null
