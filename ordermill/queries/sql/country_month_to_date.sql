select country, date_day, $measures
from ($gold_dim_date)
join ($dated_lines) on date_trunc('month', invoice_date) = month_start and invoice_date <= date_day
group by country, date_day
