select country, calendar_year,
    row_number() over (partition by country, calendar_year order by net_sales desc, stock_code)::int as place,
    stock_code, description, net_sales,
    net_sales::double / nullif(sum(net_sales) over (partition by country, calendar_year), 0)::double as share_of_market
from (
    select country, year(invoice_ts)::int as calendar_year, stock_code, ifnull(sum(line_amount), 0) as net_sales
    from ($dated_lines)
    where country is not null
    group by all
)
join ($gold_dim_product) using (stock_code)
qualify place <= 10
