with known (dimension_name, natural_key) as (
    select 'dim_customer', customer_key from ($gold_dim_customer)
    union all select 'dim_product', stock_code from ($gold_dim_product)
    union all select 'dim_country', ifnull(country, '_null_') from ($gold_dim_country)
    union all select 'dim_date', date_day::varchar from ($gold_dim_date)
),
referred as (
    select line_amount,
        unnest(['dim_customer', 'dim_product', 'dim_country', 'dim_date']) as dimension_name,
        unnest([customer_key, stock_code, ifnull(country, '_null_'), invoice_date::varchar]) as natural_key
    from ($incoming_alone $kept_from_landed)
)
select dimension_name, natural_key, count(*) as line_count, sum(line_amount) as net_sales
from referred
anti join known using (dimension_name, natural_key)
where natural_key is not null
group by all
