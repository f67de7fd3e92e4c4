select new.*,
    case when old.country_key is null then 'inserted' when old is distinct from new then 'updated' else 'unchanged' end
        as change_type
from ($bronze_and_incoming $countries_from_landed) new
left join ($gold_dim_country) old on old.country_key = new.country_key
