select * exclude (earlier, since),
    if(earlier, (since - interval 1 year)::date, since) as from_day,
    case
        when not earlier then last_day
        when since < last_day and last_day = last_day(last_day) then last_day(last_day - interval 1 year)
        else (last_day - interval 1 year)::date
    end as to_day
from (
    select *, unnest([
        {span: 'current', earlier: false, since: first_day},
        {span: 'ytd', earlier: false, since: date_trunc('year', last_day)::date},
        {span: 'qtd', earlier: false, since: date_trunc('quarter', last_day)::date},
        {span: 'mtd', earlier: false, since: date_trunc('month', last_day)::date},
        {span: 'prior_year', earlier: true, since: first_day},
        {span: 'prior_year_ytd', earlier: true, since: date_trunc('year', last_day)::date}
    ], recursive := true)
    from cells
)
