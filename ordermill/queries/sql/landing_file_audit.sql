select delivery_id, file_name, size_bytes, sha256(ifnull(file_text, '')) as sha256,
    case when bool_or(is_whole) over earlier then 'already_present' when is_whole then 'accepted' else 'truncated' end
        as status
from (
    select *, strlen(ifnull(file_text, '')) as size_bytes, size_bytes >= ifnull(min_bytes, 40000000) as is_whole
    from extract_files
)
window earlier as (
    partition by file_name order by received_at, delivery_id rows between unbounded preceding and 1 preceding
)
