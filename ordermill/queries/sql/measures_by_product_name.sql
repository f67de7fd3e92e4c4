select product_name, year(invoice_ts)::int as calendar_year, quarter(invoice_ts)::int as calendar_quarter, $measures
from ($silver_order_lines)
join (select stock_code, description as product_name from ($gold_dim_product)) using (stock_code)
group by product_name, calendar_year, calendar_quarter
