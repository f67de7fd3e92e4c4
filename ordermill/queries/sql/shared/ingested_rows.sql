with lines as (
    select file_name, source_sheet, sha256, unnest(pieces) as line, generate_subscripts(pieces, 1) as line_number
    from (select *, regexp_split_to_array(file_text, '\r?\n') as pieces from extract_files)
    join ($landing_file_audit) using (delivery_id, file_name)
    where status = 'accepted'
),
split as (
    select *, [
        nullif(if(cell like '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        for cell in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] as cells
    from lines
),
named as (
    select body.*, [
        body.cells[list_position(header.cells, name)]
        for name in [
            'Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'
        ]
    ] as text
    from split body
    join split header on header.file_name = body.file_name and header.line_number = 1
    where body.line_number > 1 and body.line <> ''
),
screened as (
    select *, [
        if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(cell), null) for cell in text
    ] as number
    from named
)
select
    text[1] as invoice,
    text[2] as stock_code,
    text[3] as description,
    try_cast(number[4] as double) as quantity,
    case when regexp_full_match(text[5], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') and text[5] >= '0001'
        then try_cast(text[5] as timestamp) end as invoice_time,
    try_cast(number[6] as double) as price,
    case when try_cast(number[7] as decimal(38, 18)) % 1 = 0 then try_cast(number[7] as bigint) end as customer_id,
    text[8] as country,
    source_sheet,
    file_name as source_file,
    sha256 as source_sha256
from screened
