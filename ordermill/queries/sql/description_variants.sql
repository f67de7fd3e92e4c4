with placed as (
    select stock_code, (row_number() over best_first)::int as place, description, line_count, first_used, last_used,
        first(description) over best_first as settled
    from (
        select stock_code, description, count(*) as line_count,
            min(invoice_ts) as first_used,
            max(invoice_ts) as last_used
        from ($silver_order_lines)
        where description is not null
        group by all
    )
    window best_first as (partition by stock_code order by line_count desc, last_used desc nulls last, description)
    qualify count(*) over (partition by stock_code) > 1
),
-- DuckDB measures edit distance in bytes, so each character of a pair is first given a one-byte stand-in.
recoded as (
    select *,
        array_to_string(list_distinct(regexp_extract_all(description || settled, '(?s).')), '') as alphabet,
        array_to_string([chr(code::int) for code in range(1, 128)], '') as stand_ins
    from placed
)
select * exclude (settled, alphabet, stand_ins),
    levenshtein(translate(description, alphabet, stand_ins), translate(settled, alphabet, stand_ins))::int
        as edit_distance,
    translate(description, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(settled, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as same_but_for_case
from recoded
