with cells as (
    select calendar_year, calendar_quarter, max(date_day) as last_day,
        grouping(calendar_year, calendar_quarter) as rolled_up
    from ($gold_dim_date)
    group by rollup (calendar_year, calendar_quarter)
),
evaluated as (
    select calendar_year, calendar_quarter, line_type as type, $measures
    from cells
    join ($silver_order_lines) on invoice_date <= last_day and year(invoice_date) = year(last_day)
    where country = 'United Kingdom'
    group by rolled_up, calendar_year, calendar_quarter, rollup (line_type)
    having rolled_up = 0 or grouping(line_type) = 1
)
select
    case
        when type is not null then 'calendar_year, calendar_quarter, line_type'
        when calendar_quarter is not null then 'calendar_year, calendar_quarter'
        when calendar_year is not null then 'calendar_year'
        else 'total'
    end as level_name,
    calendar_year, calendar_quarter, type as line_type, net_sales, orders, customers,
    gross_sales::double / nullif(units_sold, 0) as realised_unit_price
from evaluated
