with figures as (
    select count(*) as "rows", $raw_defects,
        count(distinct invoice) as distinct_invoices,
        count(distinct stock_code) as distinct_stockcodes,
        count(distinct customer_id) as distinct_customers,
        count(distinct country) as distinct_countries
    from bronze_lines
)
select metric, metric_value,
    case when metric <> 'rows' and metric not like 'distinct%'
        then metric_value / nullif((select count(*) from bronze_lines), 0) end as share_of_rows,
    (select min(invoice_time) from bronze_lines) as first_time,
    (select max(invoice_time) from bronze_lines) as last_time,
    not exists (from ($extract_reconciliation) where status <> 'ok') as reconciles
from (unpivot figures on columns(*) into name metric value metric_value)
