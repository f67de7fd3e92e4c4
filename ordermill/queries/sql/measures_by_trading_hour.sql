select row_number() over (order by month_number, day_of_week, hour_of_day)::int as sort_position,
    month_name, day_name, hour_of_day, net_sales, units_sold, orders, avg_order_value, customers
from (
    select month_number, month_name, day_of_week, day_name, hour(invoice_ts)::int as hour_of_day, $measures
    from ($silver_order_lines)
    join ($gold_dim_date) on date_day = invoice_date
    group by month_number, month_name, day_of_week, day_name, hour_of_day
)
