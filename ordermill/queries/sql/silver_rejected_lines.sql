select invoice_no, stock_code, description, quantity, unit_price, line_amount, invoice_ts, customer_id, country,
    line_type, source_sheet, if(copy_number = 1, 'non_product_stock_code', 'exact_duplicate') as reject_reason
from ($bronze_alone $ranked_from_landed)
where copy_number > 1 or is_non_product
