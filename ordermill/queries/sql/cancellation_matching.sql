with kept as materialized ($silver_order_lines)
select c.order_line_key, c.customer_key, c.stock_code, c.line_amount,
    case when c.is_guest then 'guest' when s.order_line_key is null then 'unmatched' else 'matched' end as status,
    s.order_line_key as sale_line_key,
    s.invoice_no as sale_invoice_no,
    (c.invoice_date - s.invoice_date)::int as days_after_sale,
    -c.quantity::bigint > s.quantity as exceeds_sale
from (from kept where line_type = 'cancellation') c
left join (from kept where line_type = 'sale') s
    on s.customer_id = c.customer_id and s.stock_code = c.stock_code and s.invoice_ts <= c.invoice_ts
qualify row_number() over (
    partition by c.order_line_key, c.customer_key order by s.invoice_ts desc, s.order_line_key
) = 1
