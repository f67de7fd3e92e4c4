select $duplicate_key, line_type, line_amount,
    if(is_non_product, 'quarantine', 'silver') as destination,
    count(*) - 1 as duplicates_quarantined
from ($incoming_alone $staged_from_landed)
group by all
