select first_sheet, source_sheet as repeating_sheet,
    count(*) as repeated_rows,
    count(distinct row($duplicate_key)) as shared_lines,
    ifnull(sum(line_amount), 0) as repeated_amount,
    min(invoice_ts) as first_time,
    max(invoice_ts) as last_time,
    count(*) / max(sheet_rows) as share_of_extract
from (select *, count(*) over (partition by source_sheet) as sheet_rows from ($bronze_alone $ranked_from_landed))
where source_sheet <> first_sheet
group by all
