select
    md5(stock_code) as product_key,
    stock_code,
    coalesce(
        first(k.description order by uses desc, last_used desc nulls last, k.description)
            filter (k.description is not null),
        '(no description)'
    ) as description,
    count(k.description) = 0 as is_description_missing,
    count(distinct k.description) as description_variants,
    min(invoice_ts)::date as first_sold_date,
    max(invoice_ts)::date as last_sold_date,
    count(distinct invoice_no) as invoice_count,
    $units_total as units_sold,
    (sign(sum(ticks)) * ((2 * abs(sum(ticks)) + count(ticks)) // nullif(2 * count(ticks), 0)))::double / 10000
        as avg_unit_price
from (
    select *,
        (unit_price::decimal(30, 4) * 10000)::hugeint as ticks,
        count(*) over same_name as uses,
        max(invoice_ts) over same_name as last_used
    from ($kept_from_landed)
    window same_name as (partition by stock_code, description)
) k
group by stock_code
