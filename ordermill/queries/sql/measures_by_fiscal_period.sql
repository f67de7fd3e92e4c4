select country = 'United Kingdom' as is_domestic, fiscal_year, fiscal_month_number, $measures
from ($silver_order_lines)
join ($gold_dim_date) on date_day = invoice_date
group by is_domestic, fiscal_year, rollup (fiscal_month_number)
