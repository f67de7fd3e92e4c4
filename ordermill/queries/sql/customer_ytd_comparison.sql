select customer_id, month_start,
    sum(line_amount) filter (years_back = 0) as ytd_net_sales,
    nullif(count(distinct invoice_no) filter (years_back = 0), 0) as ytd_orders,
    nullif(count(distinct stock_code) filter (years_back = 0), 0) as ytd_products_sold,
    sum(line_amount) filter (years_back = 1) as prior_net_sales,
    nullif(count(distinct invoice_no) filter (years_back = 1), 0) as prior_orders,
    nullif(count(distinct stock_code) filter (years_back = 1), 0) as prior_products_sold
from (select distinct month_start, unnest([0, 1]) as years_back from ($gold_dim_date))
join ($dated_lines) on year(invoice_date) = year(month_start) - years_back and month(invoice_date) <= month(month_start)
where not is_guest
group by all
