with sales as materialized ($dated_sales)
select *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as recency_score,
    (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as frequency_score,
    (1 + 5 * (rank() over (order by gross_sales) - 1) // count(*) over ())::int as value_score
from (
    select customer_id, ((select max(invoice_date) from sales) - max(invoice_date))::int as recency_days,
        count(distinct invoice_no) as order_count,
        ifnull(sum(line_amount), 0) as gross_sales
    from sales
    where not is_guest
    group by customer_id
)
