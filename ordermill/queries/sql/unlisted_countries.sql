select country, count(*) as line_count, sum(line_amount) as net_sales, max(invoice_date) as last_order_date
from ($silver_order_lines)
anti join market_access using (country)
where country is not null
group by all
