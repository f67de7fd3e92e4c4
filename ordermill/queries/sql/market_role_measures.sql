select customer_key, customer_country, lifetime_net_sales, $measures
from (select customer_key, country as customer_country, net_sales as lifetime_net_sales from ($gold_dim_customer))
left join (from ($silver_order_lines) where country = 'United Kingdom') using (customer_key)
group by customer_key, customer_country, lifetime_net_sales
