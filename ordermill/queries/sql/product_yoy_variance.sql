select stock_code, month_start,
    sum(line_amount) filter (years_back = 0) as net_sales,
    sum(line_amount) filter (years_back = 1) as prior_net_sales,
    net_sales - prior_net_sales as yoy_variance,
    (ifnull(net_sales, 0) - prior_net_sales)::double / nullif(prior_net_sales, 0)::double as yoy_variance_pct
from (select distinct month_start, unnest([0, 1]) as years_back from ($gold_dim_date))
join ($dated_lines) on year(invoice_date) = year(month_start) - years_back and month(invoice_date) = month(month_start)
group by stock_code, month_start
