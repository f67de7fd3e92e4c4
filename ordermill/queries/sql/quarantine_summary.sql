select reject_reason, line_type,
    count(*) as row_count,
    count(distinct invoice_no) as invoice_count,
    sum(quantity)::bigint as removed_units,
    sum(line_amount) as removed_amount,
    count(*) / (select count(*) from bronze_lines) as share_of_staged
from ($silver_rejected_lines)
group by reject_reason, line_type
