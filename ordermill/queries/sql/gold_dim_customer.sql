$bronze_alone $customers_from_landed
