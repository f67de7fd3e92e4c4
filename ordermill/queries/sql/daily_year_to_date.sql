select date_day, $measures
from ($gold_dim_date)
left join ($dated_lines) on year(invoice_date) = calendar_year and invoice_date <= date_day
group by date_day
