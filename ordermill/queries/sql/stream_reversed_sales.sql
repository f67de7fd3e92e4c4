with lines as materialized (from ($incoming_alone $kept_from_landed) where invoice_no is not null)
select customer_id, stock_code, unit_price, s.quantity,
    s.invoice_no as sale_invoice_no,
    s.invoice_ts as sale_ts,
    c.invoice_no as cancel_invoice_no,
    c.invoice_ts as cancel_ts,
    s.line_amount as reversed_amount
from lines s
join lines c using (customer_id, stock_code, unit_price)
where s.line_type = 'sale' and s.quantity > 0
    and c.line_type = 'cancellation' and c.quantity = -s.quantity
    and c.invoice_ts between s.invoice_ts and s.invoice_ts + interval 168 hour
