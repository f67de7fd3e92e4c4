select count(*) as staged_rows,
    count(*) filter (copy_number = 2) as duplicated_groups,
    count(*) filter (copy_number > 1) as surplus_rows,
    count(distinct row($duplicate_key)) filter (source_sheet <> first_sheet) as cross_extract_groups,
    ifnull(sum(line_amount) filter (line_type = 'sale'), 0) as gross_before_cleaning,
    ifnull(sum(line_amount) filter (line_type = 'sale' and copy_number > 1), 0) as surplus_gross,
    surplus_gross::double / nullif(gross_before_cleaning, 0)::double as surplus_share
from ($bronze_alone $ranked_from_landed)
