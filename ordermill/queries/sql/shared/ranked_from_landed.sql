select *,
    row_number() over (
        partition by $duplicate_key order by source_sheet, description nulls last, country nulls last, loaded_at
    ) as copy_number,
    count(*) over (partition by $duplicate_key) as copies,
    min(source_sheet) over (partition by $duplicate_key) as first_sheet,
    min(loaded_at) over (partition by $duplicate_key) as first_loaded_at
from ($staged_from_landed)
