with recursive kept as materialized ($silver_order_lines),
names as (select distinct stock_code, description from kept where line_type = 'sale' and unit_price > 0),
links as (select distinct a.stock_code as code, b.stock_code as other from names a join names b using (description)),
reachable (stock_code, code) as (
    select distinct stock_code, stock_code from kept
    union
    select stock_code, other from reachable join links using (code)
)
select stock_code, family_code,
    count(*) over (partition by family_code) as family_size,
    ifnull(sum(net_sales) over (partition by family_code), 0) as family_net_sales
from (select stock_code, min(code) as family_code from reachable group by all)
join (select stock_code, sum(line_amount) as net_sales from kept group by all) using (stock_code)
