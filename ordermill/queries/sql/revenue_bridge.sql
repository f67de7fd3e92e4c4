select date_trunc('month', invoice_ts)::date as month_start,
    ifnull(sum(line_amount) filter (part = 'staged'), 0) as staged_amount,
    ifnull(sum(line_amount) filter (part = 'exact_duplicate'), 0) as duplicate_amount,
    ifnull(sum(line_amount) filter (part = 'non_product_stock_code'), 0) as non_product_amount,
    ifnull(sum(line_amount) filter (part = 'sale'), 0) as gross_sales,
    ifnull(sum(line_amount) filter (part = 'cancellation'), 0) as cancellation_amount,
    ifnull(sum(line_amount) filter (part = 'adjustment'), 0) as adjustment_amount,
    gross_sales + cancellation_amount + adjustment_amount as net_sales
from (
    select invoice_ts, line_amount, 'staged' as part from ($stage_order_lines)
    union all select invoice_ts, line_amount, reject_reason from ($silver_rejected_lines)
    union all select invoice_ts, line_amount, line_type from ($silver_order_lines)
)
group by month_start
