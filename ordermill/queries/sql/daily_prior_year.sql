with cells as (select date_day as first_day, date_day as last_day from ($gold_dim_date))
select last_day as date_day, span as time_calc, $measures
from (from ($spans_of_cells) where span like 'prior_year%')
left join ($dated_lines) on year(invoice_date) = year(to_day) and invoice_date between from_day and to_day
group by date_day, time_calc
