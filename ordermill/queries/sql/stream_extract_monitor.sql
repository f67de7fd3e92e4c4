select *,
    case sign(row_count - expected_rows)
        when -1 then 'short' when 0 then 'complete' when 1 then 'over' else 'not_listed'
    end as status
from (
    select source_sheet, count(*) as row_count, $raw_defects,
        min(invoice_time) as first_time,
        max(invoice_time) as last_time
    from bronze_lines
    group by all
)
left join control_totals using (source_sheet)
