with cells as (
    select request_id, min(date_day) as first_day, max(date_day) as last_day
    from report_requests
    join ($gold_dim_date) on date_day between ifnull(date_from, date_day) and ifnull(date_to, date_day)
    group by request_id
),
asked as (
    select request_id, country as only_country, line_type as only_type, user_id from report_requests
),
evaluated as (
    select request_id, span, $measures
    from ($spans_of_cells)
    join asked using (request_id)
    join ($dated_lines) k on invoice_date between from_day and to_day
    where (only_country is null or only_country = k.country)
        and (only_type is null or only_type = line_type)
        and (user_id is null or exists (from market_access g where g.user_id = asked.user_id and g.country = k.country))
    group by request_id, span
)
select request_id, $time_calculation_value as measure_value
from report_requests
left join ($named_measure_values) using (request_id, measure_name)
group by request_id, time_calc
