select row_number() over (order by count(*) desc, stock_code nulls last)::int as place,
    stock_code, count(*) as row_count
from ($stage_order_lines)
where is_non_product
group by stock_code
qualify place <= 12
