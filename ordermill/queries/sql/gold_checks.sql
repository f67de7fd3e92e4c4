with fact as materialized ($gold_fct_sales),
cells (table_name, column_name, value) as materialized (
    select 'fct_sales',
        unnest(['order_line_key', 'date_key', 'customer_key_sk', 'product_key', 'country_key', 'line_type']),
        unnest([order_line_key, date_key::varchar, customer_key_sk, product_key, country_key, line_type])
    from fact
    union all
    select 'dim_customer', unnest(['customer_key_sk', 'customer_key']), unnest([customer_key_sk, customer_key])
    from ($gold_dim_customer)
    union all
    select 'dim_product', unnest(['product_key', 'stock_code', 'description']),
        unnest([product_key, stock_code, description])
    from ($gold_dim_product)
    union all
    select 'dim_country', unnest(['country_key', 'country']), unnest([country_key, country]) from ($gold_dim_country)
    union all
    select 'dim_date', unnest(['date_key', 'date_day']), unnest([date_key::varchar, date_day::varchar])
    from ($gold_dim_date)
),
occurrences as (
    select table_name, column_name, value, count(*) as times,
        bool_or(table_name <> 'fct_sales') over (partition by column_name, value) as in_dimension
    from cells
    group by table_name, column_name, value
),
declared as (
    select table_name, check_name, column_name
    from (values
        ('fct_sales', ['not_null', 'unique'], ['order_line_key']),
        ('fct_sales', ['not_null', 'foreign_key'], ['date_key', 'customer_key_sk', 'product_key', 'country_key']),
        ('fct_sales', ['accepted_values'], ['line_type']),
        ('dim_customer', ['not_null', 'unique'], ['customer_key_sk', 'customer_key']),
        ('dim_product', ['not_null', 'unique'], ['product_key', 'stock_code']),
        ('dim_product', ['not_null'], ['description']),
        ('dim_country', ['not_null', 'unique'], ['country_key', 'country']),
        ('dim_date', ['not_null', 'unique'], ['date_key', 'date_day'])
    ) listed (table_name, check_names, column_names),
        unnest(check_names) a (check_name), unnest(column_names) b (column_name)
),
counted as (
    select table_name, check_name, column_name, ifnull(sum(case
        when check_name = 'not_null' and value is null then times
        when check_name = 'unique' and value is not null and times > 1 then 1
        when check_name = 'foreign_key' and value is not null and not in_dimension then times
        when check_name = 'accepted_values' and value not in ('sale', 'cancellation', 'adjustment') then 1
    end), 0)::bigint as failures
    from declared left join occurrences using (table_name, column_name)
    group by all
    union all
    select 'fct_sales', 'reconciliation', '*', ((f.lines <> k.lines or abs(f.amount - k.amount) > 0.01) is true)::bigint
    from (select count(*) as lines, sum(line_amount) as amount from fact) f
    positional join (select count(*) as lines, sum(line_amount) as amount from ($silver_order_lines)) k
)
select *, failures = 0 as passed from counted
