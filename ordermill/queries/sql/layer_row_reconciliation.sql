select source_sheet,
    count(*) filter (layer = 'staging') as staging_rows,
    count(*) filter (layer = 'kept') as kept_rows,
    count(*) filter (layer = 'rejected') as rejected_rows,
    kept_rows + rejected_rows as accounted_for,
    staging_rows - accounted_for as unaccounted,
    unaccounted = 0 as passed
from (
    select source_sheet, 'staging' as layer from ($bronze_and_incoming from landed)
    union all select source_sheet, 'kept' from ($silver_order_lines)
    union all select source_sheet, 'rejected' from ($silver_rejected_lines)
)
group by source_sheet
