-- One current row per shop after merging the shop list.
SELECT DISTINCT * FROM shop_info
