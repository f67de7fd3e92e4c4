select
    md5(customer_key) as customer_key_sk,
    customer_key,
    customer_key = 'UNKNOWN' as is_guest,
    first(k.country order by invoice_ts desc nulls last, k.country nulls last) as country,
    count(distinct k.country) > 1 as has_multiple_countries,
    min(invoice_ts)::date as first_order_date,
    max(invoice_ts)::date as last_order_date,
    date_trunc('month', min(invoice_ts))::date as cohort_month,
    count(distinct invoice_no) as order_count,
    $gross_total as gross_sales,
    $cancelled_total as cancellations,
    gross_sales + cancellations as net_sales
from ($kept_from_landed) k
group by customer_key
