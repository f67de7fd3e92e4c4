select new.*,
    case when old.stock_code is null then 'inserted' when old is distinct from new then 'updated' else 'unchanged' end
        as change_type,
    old.description as previous_description
from ($bronze_and_incoming $products_from_landed) new
left join ($gold_dim_product) old on old.stock_code = new.stock_code
