with recursive items as materialized ($basket_items),
totals as (select count(distinct invoice_no) as all_baskets from items),
holders (invoice_no, stock_codes, last_code, set_size) as (
    select invoice_no, stock_code, stock_code, 1 from items
    union all
    select invoice_no, stock_codes || '|' || stock_code, stock_code, set_size + 1
    from holders join items using (invoice_no), totals
    where stock_code > last_code
    qualify count(*) over (partition by stock_codes, stock_code) * 200 >= greatest(20 * 200, all_baskets)
)
select stock_codes, set_size, count(*) as baskets, count(*) / max(all_baskets) as support
from holders, totals
where set_size > 1
group by all
