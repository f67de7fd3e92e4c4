with items as materialized (select *, count(*) over (partition by stock_code) as baskets from ($basket_items))
select a.stock_code as code_a, b.stock_code as code_b, count(*) as pair_baskets,
    a.baskets as baskets_a,
    b.baskets as baskets_b,
    pair_baskets / baskets_a as confidence_a_to_b,
    pair_baskets / baskets_b as confidence_b_to_a,
    count(*) * (select count(distinct invoice_no) from items) / (a.baskets * b.baskets) as lift
from items a
join items b on a.invoice_no = b.invoice_no and a.stock_code < b.stock_code
group by code_a, code_b, baskets_a, baskets_b
having pair_baskets >= 10
