select $duplicate_key,
    count(*) as copies,
    count(distinct source_sheet) as extracts,
    min(source_sheet) as first_sheet,
    max(source_sheet) as last_sheet,
    count(distinct [description]) > 1 as descriptions_differ,
    count(distinct [country]) > 1 as countries_differ,
    sum(line_amount) - max(line_amount) as surplus_amount
from ($stage_order_lines)
group by all
having copies > 1
