with histories as (
    select list(distinct date_trunc('month', invoice_ts)) as bought
    from ($dated_sales)
    where not is_guest
    group by customer_id
),
months as (
    select unnest(generate_series(min(list_min(bought)), max(list_max(bought)), interval 1 month)) as month
    from histories
)
select month::date as month_start,
    count(*) filter (this_month) as buyers,
    count(*) filter (is_first) as new_buyers,
    count(*) filter (this_month and last_month) as retained_buyers,
    count(*) filter (this_month and not last_month and not is_first) as returning_buyers,
    count(*) filter (last_month and not this_month) as lapsed_buyers
from (
    select month, list_contains(bought, month) as this_month,
        list_contains(bought, month - interval 1 month) as last_month, month = list_min(bought) as is_first
    from months, histories
)
group by all
