select stock_code, date_trunc('month', invoice_ts)::date as month_start,
    count(*) as line_count,
    count(distinct invoice_no) as invoice_count,
    ifnull(sum(line_amount) filter (line_type = 'sale'), 0) as charged_amount,
    ifnull(sum(line_amount) filter (line_type = 'cancellation'), 0) as cancelled_amount,
    ifnull(sum(line_amount) filter (line_type = 'adjustment'), 0) as adjusted_amount,
    charged_amount + cancelled_amount + adjusted_amount as net_amount
from ($silver_rejected_lines)
where reject_reason = 'non_product_stock_code'
group by stock_code, month_start
