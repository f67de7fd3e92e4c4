$bronze_alone $products_from_landed
