sum(case when line_type = 'sale' then quantity when line_type is not null then 0 end)::bigint
