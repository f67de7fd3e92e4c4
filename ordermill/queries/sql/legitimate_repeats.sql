select invoice_no, stock_code,
    sum(copies)::bigint as row_count,
    count(*) as variants,
    count(distinct [quantity]) > 1 as quantity_differs,
    count(distinct [unit_price]) > 1 as price_differs,
    sum(line_amount) as variant_amount
from (
    select invoice_no, stock_code, quantity, unit_price, line_amount, count(*) as copies
    from ($stage_order_lines)
    where invoice_no is not null and stock_code is not null
    group by all
)
group by all
having variants > 1
