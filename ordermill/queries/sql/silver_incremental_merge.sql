select order_line_key, customer_key,
    case when old.line_type is null then 'inserted' when old is distinct from new then 'updated' else 'unchanged' end
        as change_type,
    new.description, new.country, new.line_amount, new.was_duplicated, new.source_sheet, new.loaded_at
from ($bronze_and_incoming $kept_from_landed) new
left join ($silver_order_lines) old using (order_line_key, customer_key)
semi join ($incoming_alone $kept_from_landed) using (order_line_key, customer_key)
