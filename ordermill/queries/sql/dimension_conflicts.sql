with products as (
    select count(distinct description) as names, count(*) as lines from ($silver_order_lines) group by stock_code
),
buyers as (
    select count(distinct country) as countries, count(*) as lines
    from ($silver_order_lines) where not is_guest group by customer_id
),
judged (conflict, is_affected, lines) as (
    select 'several_descriptions', names > 1, lines from products
    union all select 'no_description', names = 0, lines from products
    union all select 'several_countries', countries > 1, lines from buyers
    union all select unnest(['several_descriptions', 'no_description', 'several_countries']), null, null
)
select conflict,
    count(*) filter (is_affected) as affected,
    count(lines) as members,
    ifnull(sum(lines) filter (is_affected), 0)::bigint as affected_lines,
    affected / nullif(members, 0) as affected_share
from judged
group by conflict
