with lines as materialized (
    select *, date_trunc('month', invoice_ts)::date as month, min(month) over (partition by customer_id) as cohort_month
    from ($dated_lines)
    where not is_guest
),
second_orders as (
    select customer_id, list(month order by month)[2] as second_order_month
    from (
        select customer_id, invoice_no, min(month) as month
        from lines where line_type = 'sale' and invoice_no is not null group by all
    )
    group by all
),
cohorts as (select cohort_month, count(distinct customer_id) as cohort_size from lines group by all)
select cohort_month, date_diff('month', cohort_month, month)::int as months_since, cohort_size,
    count(distinct customer_id) as active_customers,
    active_customers / cohort_size as retention_rate,
    count(distinct customer_id) filter (second_order_month <= month) as repeat_buyers,
    sum(line_amount) as net_sales
from lines join cohorts using (cohort_month) left join second_orders using (customer_id)
group by cohort_month, months_since, cohort_size
