SELECT * FROM loaded_sellers
