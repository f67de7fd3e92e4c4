with attempts as (
    select *, layer = 'silver' or sum(failed_checks) filter (layer = 'silver') over (partition by run_number) = 0
        as is_replaced
    from (
        select 1 as run_number, * from ($files_as_bronze from ($warehouse_build))
        union all
        select 2, * from ($warehouse_build)
    )
    where layer <> 'staging'
)
select run_number, table_name,
    case when not is_replaced then 'skipped' when failed_checks > 0 then 'failed' else 'passed' end as status,
    if(is_replaced, failed_checks, null) as failed_checks,
    arg_max(row_count, run_number) filter (is_replaced) over (partition by table_name order by run_number)
        as stored_rows
from attempts
