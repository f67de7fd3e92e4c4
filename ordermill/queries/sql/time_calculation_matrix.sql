with cells as (
    select grain, min(date_day) as first_day, max(date_day) as last_day
    from (select date_day, unnest(['year', 'quarter', 'month']) as grain from ($gold_dim_date))
    group by grain, date_trunc(grain, date_day)
),
evaluated as (
    select grain, first_day, span, $measures
    from ($spans_of_cells)
    left join ($dated_lines) on year(invoice_date) = year(to_day) and invoice_date between from_day and to_day
    group by grain, first_day, span
)
select grain, first_day as period_start, time_calc, measure_name, $time_calculation_value as measure_value
from (
    select *, unnest([
        'current', 'ytd', 'qtd', 'mtd', 'prior_year', 'prior_year_ytd', 'yoy_variance', 'yoy_variance_pct'
    ]) as time_calc
    from ($named_measure_values)
)
group by grain, period_start, time_calc, measure_name
