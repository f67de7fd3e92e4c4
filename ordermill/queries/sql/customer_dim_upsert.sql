select new.*,
    case when old.customer_key is null then 'inserted' when old is distinct from new then 'updated' else 'unchanged' end
        as change_type
from ($bronze_and_incoming $customers_from_landed) new
left join ($gold_dim_customer) old on old.customer_key = new.customer_key
