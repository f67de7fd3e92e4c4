with all_landed as (from bronze_lines union all from incoming_lines),
bad_load as (select distinct loaded_at from all_landed order by loaded_at desc limit 1 offset 1),
withdrawn as (with landed as (from all_landed semi join bad_load using (loaded_at)) $kept_from_landed),
remaining as (with landed as (from all_landed anti join bad_load using (loaded_at)) $kept_from_landed)
select order_line_key, customer_key,
    case when remaining.line_type is null then 'removed' when old.loaded_at = withdrawn.loaded_at then 'restored'
        else 'retained' end as change_type,
    old.line_amount, remaining.description, remaining.country, remaining.was_duplicated, remaining.source_sheet,
    remaining.loaded_at
from ($bronze_and_incoming $kept_from_landed) old
join withdrawn using (order_line_key, customer_key)
left join remaining using (order_line_key, customer_key)
