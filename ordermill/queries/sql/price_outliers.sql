with priced as materialized (from ($silver_order_lines) where line_type = 'sale' and unit_price > 0)
select order_line_key, customer_key, stock_code, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') as direction,
    quantity * (unit_price::decimal(38, 4) - median_price) as amount_effect
from priced
join (
    select stock_code, list(unit_price order by unit_price)[(count(*) + 1) // 2] as median_price
    from priced
    group by stock_code
    having count(*) >= 10
) using (stock_code)
where unit_price >= 5 * median_price::decimal(38, 4) or 5 * unit_price::decimal(38, 4) <= median_price
