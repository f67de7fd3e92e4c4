select customer_id, count(*) as purchase_days, avg(gap) as mean_gap_days, median(gap)::double as median_gap_days,
    max(gap)::int as max_gap_days,
    (max(latest_sale) - max(invoice_date))::int as days_silent,
    days_silent > max_gap_days as is_overdue
from (
    select *, invoice_date - lag(invoice_date) over (partition by customer_id order by invoice_date) as gap,
        max(invoice_date) over () as latest_sale
    from (select distinct customer_id, invoice_date from ($dated_sales))
)
where customer_id is not null
group by customer_id
having purchase_days > 1
