with kept as materialized ($silver_order_lines),
overall as (from ($star_measures) where period_label = 'total'),
sides (tie_out, left_value, reconciling_item, right_value) as (
    select 'net_to_silver', net_sales, 0, (select sum(line_amount) from kept) from overall
    union all
    select 'gross_to_net', ifnull(gross_sales, 0) - ifnull(cancellations, 0),
        (select sum(line_amount) from kept where line_type = 'adjustment'), net_sales
    from overall
    union all
    select 'customers_to_dimension', customers, (select max(is_guest::int) from kept),
        (select count(*) from ($gold_dim_customer))
    from overall
    union all
    select 'home_market', sum(line_amount), 0, sum(line_amount) from kept where country = 'United Kingdom'
    union all
    select 'years_to_total', sum(line_amount) filter (invoice_ts is not null),
        sum(line_amount) filter (invoice_ts is null), sum(line_amount)
    from kept
    union all
    select 'prior_year_' || calendar_year, sum(line_amount), 0, sum(line_amount)
    from (select distinct calendar_year from ($gold_dim_date) qualify calendar_year > min(calendar_year) over ())
    left join kept on year(invoice_ts) = calendar_year - 1
    group by calendar_year
)
select *, left_value + reconciling_item = right_value as agrees
from (select tie_out, coalesce(columns(* exclude (tie_out)), 0)::decimal(38, 4) from sides)
