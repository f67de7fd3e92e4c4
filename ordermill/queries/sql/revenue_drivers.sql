with members (driver, member, member_name, net_sales) as (
    select 'product', stock_code, p.description, ifnull(sum(line_amount), 0)
    from ($silver_order_lines) join ($gold_dim_product) p using (stock_code)
    group by all
    union all
    select 'country', country, country, ifnull(sum(line_amount), 0) from ($silver_order_lines) group by all
)
select driver, row_number() over (partition by driver order by net_sales desc, member nulls last)::int as place,
    member, member_name, net_sales,
    net_sales::double / nullif(sum(net_sales) over (partition by driver), 0)::double as share_of_total
from members
qualify place <= 20
