select *, sum(amount_added) over loads as net_sales_after, row_number() over loads > 1 as is_restatement
from (
    select date_trunc('month', invoice_ts)::date as month_start, first_loaded_at as loaded_at,
        count(*) as lines_added,
        ifnull(sum(line_amount), 0) as amount_added
    from ($bronze_alone $ranked_from_landed)
    where copy_number = 1 and not is_non_product and invoice_ts is not null
    group by all
)
window loads as (partition by month_start order by loaded_at)
