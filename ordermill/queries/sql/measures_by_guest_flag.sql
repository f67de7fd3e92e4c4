with own_lines as (
    select year(invoice_ts)::int as calendar_year, is_guest, $measures
    from ($dated_lines)
    group by calendar_year, is_guest
)
select 'dim_customer' as flag_source, * from own_lines
union all
select 'fct_sales', own.* replace (
    identified.customers as customers,
    guests.net_sales::double / nullif(own.net_sales, 0)::double as guest_revenue_share,
    identified.sales_per_customer as sales_per_customer
)
from own_lines own
left join own_lines guests on guests.calendar_year = own.calendar_year and guests.is_guest
left join own_lines identified on identified.calendar_year = own.calendar_year and not identified.is_guest
