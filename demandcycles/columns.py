"""Column names shared across the library."""

WEEK = "begin_of_week"
SHOP = "shop_id"
SKU = "sku_id"
CATEGORY = "category_level"
CLUSTER = "cluster_name"

CATEGORY_LEVEL_COLUMNS = ("category_level_1", "category_level_2")
MEASURE_COLUMNS = ("qty", "qty_capped", "num_sold_items", "num_instock_items")

# Numerator and denominator of sales per item, the only measures needed to compute curves.
SALES_AND_STOCK = ("qty_capped", "num_instock_items")
