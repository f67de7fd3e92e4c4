select stock_code, month_start, $measures
from (select distinct month_start from ($gold_dim_date))
join ($dated_lines)
    on date_trunc('quarter', invoice_date) = date_trunc('quarter', month_start)
    and invoice_date <= last_day(month_start)
group by stock_code, month_start
