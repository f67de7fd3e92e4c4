select stock_code, net_sales, place,
    case when net_sales > 0 then so_far::double / base::double end as cumulative_share,
    case
        when net_sales > 0 and so_far - net_sales < base * 0.80 then 'A'
        when net_sales > 0 and so_far - net_sales < base * 0.95 then 'B'
        else 'C'
    end as abc_class
from (
    select *, row_number() over ranking as place, sum(net_sales) over ranking as so_far,
        sum(greatest(net_sales, 0)) over () as base
    from (select stock_code, ifnull(sum(line_amount), 0) as net_sales from ($silver_order_lines) group by all)
    window ranking as (order by net_sales desc, stock_code)
)
