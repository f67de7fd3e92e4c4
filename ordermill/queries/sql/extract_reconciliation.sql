select source_sheet, expected_rows, landed_rows,
    ifnull(landed_rows, 0) - ifnull(expected_rows, 0) as difference,
    case
        when landed_rows is null then 'not_landed'
        when expected_rows is null then 'not_listed'
        when difference = 0 then 'ok'
        else 'mismatch'
    end as status
from (select source_sheet, count(*) as landed_rows from bronze_lines group by all)
full join control_totals using (source_sheet)
