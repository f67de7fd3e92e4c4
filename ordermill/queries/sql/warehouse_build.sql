with built (layer, table_name, row_count, line_amount_total) as (
    select 'staging', 'staging', count(*), sum(line_amount) from ($stage_order_lines)
    union all select 'silver', 'silver_order_lines', count(*), sum(line_amount) from ($silver_order_lines)
    union all select 'silver', 'silver_rejected_lines', count(*), sum(line_amount) from ($silver_rejected_lines)
    union all select 'gold', 'fct_sales', count(*), sum(line_amount) from ($gold_fct_sales)
    union all select 'gold', 'dim_customer', count(*), null from ($gold_dim_customer)
    union all select 'gold', 'dim_product', count(*), null from ($gold_dim_product)
    union all select 'gold', 'dim_country', count(*), null from ($gold_dim_country)
    union all select 'gold', 'dim_date', count(*), null from ($gold_dim_date)
)
select built.*, count(passed) as checks, count(*) filter (not passed) as failed_checks
from built
left join (from ($silver_checks) union all from ($gold_checks)) using (table_name)
group by all
