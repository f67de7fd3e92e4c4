select
    md5(ifnull(country, '_null_')) as country_key,
    country,
    country = 'United Kingdom' as is_domestic,
    country in ('Unspecified', 'European Community') as is_unallocated,
    count(distinct invoice_no) as invoice_count,
    count(distinct customer_id) + bool_or(is_guest)::int as customer_count,
    $gross_total as gross_sales,
    min(invoice_ts)::date as first_order_date,
    max(invoice_ts)::date as last_order_date
from ($kept_from_landed)
group by country
