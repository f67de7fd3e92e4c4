select file_name as source_file, delivery_id, sha256 as source_sha256,
    count(landed.source_file) as row_count,
    count(landed.source_file) filter (quantity is null or price is null or invoice_time is null) as incomplete_rows,
    min(invoice_time) as first_time,
    max(invoice_time) as last_time
from ($landing_file_audit)
left join ($ingested_rows) landed on landed.source_file = file_name
where status = 'accepted'
group by all
