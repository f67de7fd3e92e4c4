select customer_country, country as order_country, $measures
from ($silver_order_lines)
join (select customer_key, country as customer_country from ($gold_dim_customer)) using (customer_key)
group by customer_country, order_country
