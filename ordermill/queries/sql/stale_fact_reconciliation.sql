select if(grouping(month) = 1, 'total', ifnull(month, 'undated')) as period_label,
    count(*) filter (is_silver) as silver_rows,
    count(*) filter (not is_silver) as gold_rows,
    sum(line_amount) filter (is_silver) as silver_amount,
    sum(line_amount) filter (not is_silver) as gold_amount,
    abs(silver_amount - gold_amount) as amount_delta,
    silver_rows = gold_rows and (amount_delta > 0.01) is not true as passed
from (
    select strftime(invoice_ts, '%Y-%m') as month, line_amount, true as is_silver
    from ($bronze_and_incoming $kept_from_landed)
    union all
    select strftime(invoice_ts, '%Y-%m'), line_amount, false from ($gold_fct_sales)
)
group by rollup (month)
