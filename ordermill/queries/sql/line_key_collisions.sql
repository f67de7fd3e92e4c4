select order_line_key, invoice_no, stock_code, invoice_ts, quantity, unit_price,
    count(*) as line_count,
    string_agg(customer_key, ',' order by customer_key) as customer_keys,
    sum(line_amount) - max(line_amount) as amount_at_risk
from ($silver_order_lines)
group by all
having line_count > 1
